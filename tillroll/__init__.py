"""Retail order analytics on Spark: cleaning, trends, customer segments, cohorts and extracts."""

__version__ = "0.1.0"
