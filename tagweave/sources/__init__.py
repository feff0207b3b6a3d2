"""Readers and writers for capture files, Parquet tables, report files and intermediate results."""
