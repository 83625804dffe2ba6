"""Every job and report, exposed as a function of (spark, data_dir) that returns its result.

`data_dir` holds the input tables and is read-only. Jobs write to a new warehouse in the
cluster's shared directory. Each module has a companion `<module>_sql.py` with Spark-independent
DuckDB reference queries for the results that can be expressed in SQL.
"""
