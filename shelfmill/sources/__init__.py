"""Readers and writers for Parquet inputs, CSV files, versioned output tables and relational databases."""
