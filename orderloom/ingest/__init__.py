"""Ingestion of source files into the staging table."""
