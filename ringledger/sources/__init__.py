"""Readers for Parquet tables, drop folders and uploaded files."""
