"""Readers and writers for named datasets, CSV, JSON Lines and Parquet tables."""
