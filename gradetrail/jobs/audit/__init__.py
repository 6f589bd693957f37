"""Data quality checks on the source data and pipeline outputs."""
