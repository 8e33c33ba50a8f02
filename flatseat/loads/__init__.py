"""Jobs that write tables and keep them up to date.

Each module provides the load logic, which takes paths or DataFrames, and a `(spark, data_dir)` job
that runs it on a data directory and reports what was written.
"""
