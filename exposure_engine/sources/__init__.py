"""Readers and writers: Parquet tables, tab-separated import files, user pair lists."""
