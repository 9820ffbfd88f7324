"""Readers and writers: Parquet tables, raw delimited text and saved results."""
