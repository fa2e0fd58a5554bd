"""Readers for Parquet tables, incoming CSV files and a normalised warehouse."""
