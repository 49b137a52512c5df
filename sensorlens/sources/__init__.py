"""Data sources and sinks: message logs, Parquet tables and stored models."""
