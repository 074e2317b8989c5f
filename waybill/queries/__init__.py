"""Jobs and reports exposed as functions that take `(spark, folder)` and return a DataFrame.

`folder` is a warehouse or a directory of `<table>.parquet` exports. It is never modified: each job
runs on a copy in the shared scratch directory, and its query returns the output written there.

Each SQL file alongside the functions is an independent DuckDB reference implementation of the
query with the same name. The tests compare the two results.
"""
