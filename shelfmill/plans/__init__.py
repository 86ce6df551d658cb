"""Batch jobs and reports.

Each module defines its logic as DataFrame transformations, followed by entry points of the form
`name(spark, data_dir)` that run it on a directory of input tables. Entry points that write also take an `output`
directory, which defaults to a new one under `spark.checkpoint.dir`. A companion `_sql` module provides the
DuckDB SQL reference implementation used by the tests.
"""
