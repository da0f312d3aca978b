"""Entry points for every job and report: `query(spark, data_dir)` returns the result as a DataFrame.

`data_dir` is a store directory, an open `Store`, or a directory of `<table>.parquet` snapshots, and is never modified.
Queries that write use a scratch copy under `spark.checkpoint.dir` and return the written data. Query parameters are
passed as keyword arguments.

Each module has a companion `<module>_sql.py` with equivalent reference SQL, which the tests run on DuckDB.
"""
