"""Data sources and sinks: Parquet tables, CSV folders, topics and databases."""
