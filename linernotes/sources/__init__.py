"""Readers and writers for NDJSON files, Parquet tables and versioned catalogues."""
