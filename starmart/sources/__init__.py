"""Readers and writers: parquet tables, CSV extracts and master files, JDBC, staged sinks."""
