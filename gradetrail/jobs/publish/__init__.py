"""Jobs that publish output files and tag releases."""
