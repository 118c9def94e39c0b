"""Readers and writers: Parquet tables, CSV files, raw CSV lines and synthetic tables."""
