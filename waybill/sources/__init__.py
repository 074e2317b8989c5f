"""Data sources and sinks: Parquet tables, landing folders and the archive."""
