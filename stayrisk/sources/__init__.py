"""Readers and writers for Parquet tables, raw CSV input, ordered CSV files and batch tables."""
