"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the files available in `<inbox_dir>/<table>/`, stops, and returns its stored
table. Rerunning with the same `output_dir` resumes from the checkpoint. Without an inbox, the job
backfills from the table in the input directory over several micro-batches, and later runs pick up
any files added to that table.

A publication may repeat or correct a row years later, so no job sets a watermark or drops late
data. State that grows with the extracts is kept in stored tables, not on executors.
"""
