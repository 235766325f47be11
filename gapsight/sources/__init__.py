"""Readers for Parquet directories, catalog tables and SQL databases."""
