"""Readers for the raw feeds: Parquet tables, CSV files and paged CSV downloads."""
