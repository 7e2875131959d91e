"""Readers and writers for Parquet tables, CSV exports, catalog tables and stored results."""
