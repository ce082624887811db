"""Readers and writers for Parquet tables, CSV feeds, raw partner files and incrementally updated tables."""
