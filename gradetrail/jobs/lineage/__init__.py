"""School lineage jobs: link validation and the datasets derived from succession links."""
