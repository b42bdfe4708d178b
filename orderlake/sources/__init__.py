"""Sources and sinks: raw exports (Parquet or CSV) and the layered table store."""
