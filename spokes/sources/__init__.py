"""Readers and writers: Parquet tables, CSV files, JDBC databases, dated report folders."""
