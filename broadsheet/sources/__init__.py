"""Data sources and sinks: response bodies, Parquet directories and the catalog."""
