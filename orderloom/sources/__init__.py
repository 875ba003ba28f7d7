"""Readers for order files, JSON request bodies and Parquet tables."""
