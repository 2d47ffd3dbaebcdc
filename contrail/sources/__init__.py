"""Readers: parquet tables, lookup files, snapshot documents, position messages and emission logs."""
