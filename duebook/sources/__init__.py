"""Readers and writers for Parquet folders, hourly feeds, JDBC databases and published tables."""
