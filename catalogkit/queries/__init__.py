"""Predefined queries: functions that take ``(spark, data_dir)`` and run on a directory of Parquet tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module defines
the expected results of the corresponding query module in DuckDB SQL, and the tests compare the two.
"""
