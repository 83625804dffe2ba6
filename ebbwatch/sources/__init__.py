"""Data sources and sinks: Parquet directories, relational databases, CSV files and topics."""
