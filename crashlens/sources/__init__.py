"""Readers and writers: Parquet extracts, header CSV files, single-count answers."""
