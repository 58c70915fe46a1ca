"""Structured Streaming ingestion of delivered CSV files and running daily totals."""
