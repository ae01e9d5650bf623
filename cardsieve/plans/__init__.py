"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each runs one operator or job with default settings on a directory containing the tables listed in
``sources.dataset``. Jobs write under ``spark.checkpoint.dir`` and return their persisted output.

A ``..._SQL`` constant next to a function is its DuckDB reference implementation, written for
clarity rather than scale. The tests compare the two results.
"""
