"""Readers and writers for stored Parquet tables, catalog schemas, text files and relational databases."""
