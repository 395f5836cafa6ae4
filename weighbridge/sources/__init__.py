"""Readers and writers for Parquet tables, CSV files, JSON documents and upsert tables."""
