"""Readers and writers: Parquet input folders, CSV files, JDBC tables and message streams."""
