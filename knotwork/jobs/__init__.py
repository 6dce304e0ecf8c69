"""Runnable jobs. Each takes a SparkSession and a directory of source tables, and returns a DataFrame.

Jobs that write data take an `output_dir`, which defaults to a new directory under spark.checkpoint.dir.
Where a job's result can be expressed in plain SQL, a constant next to it holds the equivalent DuckDB query.
"""
