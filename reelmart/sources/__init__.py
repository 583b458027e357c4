"""Readers for stored tables and for delivered zip, CSV and Parquet files."""
