"""Readers and writers: landed parquet tables, CSV files and raw drop-file lines."""
