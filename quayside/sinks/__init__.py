"""Parquet dataset writers."""
