"""Readers for the raw inputs: Parquet tables and comma-separated exports."""
