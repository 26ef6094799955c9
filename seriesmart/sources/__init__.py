"""Data sources and sinks: Parquet tables, the remote API and databases."""
