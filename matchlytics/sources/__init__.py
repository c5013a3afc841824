"""Readers and writers for Parquet tables, CSV files, uploads and shared scratch space."""
