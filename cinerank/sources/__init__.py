"""Readers and writers: Parquet tables, delivered CSV lines, CSV and text files,
JDBC databases and incremental file loads."""
