"""Readers and writers: Parquet tables, tab-separated files, XML dumps and stored results."""
