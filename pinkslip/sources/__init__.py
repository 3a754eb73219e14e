"""Readers and writers for Parquet tables, delivered CSV files, CSV marts and the Spark catalog."""
