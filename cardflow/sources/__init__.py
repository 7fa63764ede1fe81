"""Readers and writers: Parquet source tables, CSV files, JDBC tables, the topic."""
