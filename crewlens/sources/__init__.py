"""Readers and writers for Parquet tables, CSV files and exports, relational databases and scratch space."""
