"""Predefined queries that run each job and report on a folder of input tables (see `TableFolder`).

Each query is a function that takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables
use a new warehouse under `spark.checkpoint.dir`; the input folder is never modified.

Where the result can be expressed in SQL, the function is followed by a constant with reference SQL for
DuckDB. That SQL favors simplicity over scalability, and the tests compare the two results.
"""
