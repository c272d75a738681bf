"""Readers for CSV and Parquet directory trees, staged Parquet data, and raw landing files."""
