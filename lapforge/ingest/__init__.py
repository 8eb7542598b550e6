"""Ingest timing feed rounds and delivered CSV files as string-typed rows for the raw table."""
