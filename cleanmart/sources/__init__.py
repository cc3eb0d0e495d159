"""Readers and writers for text files, CSV, Parquet tables and SQL databases."""
