"""Readers and writers for the lake's Parquet tables."""
