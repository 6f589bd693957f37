"""Batch jobs. Each takes a session and the directory of raw tables, and returns a DataFrame.

Jobs that write also take an `output_dir`, the root of a `sources.store.Store`. It defaults to a
new directory under spark.checkpoint.dir.

Jobs that can be expressed in SQL have a `.sql` file alongside them with a simple reference query.
The tests run these in DuckDB and compare the results.
"""
