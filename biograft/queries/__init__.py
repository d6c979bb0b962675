"""Predefined jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
