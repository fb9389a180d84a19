"""Readers for the raw inputs (Parquet landing tables, CSV exports, text files) and text sinks."""
