"""Data sources and sinks: feed files, Parquet tables, databases and the session catalog."""
