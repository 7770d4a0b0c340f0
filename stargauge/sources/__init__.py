"""Readers and writers for Parquet tables, JSON Lines files and incremental batch tables."""
