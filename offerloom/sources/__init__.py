"""Readers and writers for input tables, JSON feeds, gzip CSV and versioned Parquet tables."""
