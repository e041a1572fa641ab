"""Readers and writers: Parquet tables, CSV, JSON lines and relational databases."""
