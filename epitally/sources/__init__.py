"""Readers and writers for Parquet tables, delimited exports, landing files and stored tables."""
