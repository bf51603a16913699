"""Predefined Spark jobs that run against a data directory.

Each public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Most modules have a companion ``*_sql`` module with equivalent DuckDB queries, used as a reference in tests.
"""
