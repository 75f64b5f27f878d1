"""Readers and writers: CSV exports, message topics and Parquet tables."""
