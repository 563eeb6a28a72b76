"""Sources and sinks: CSV files, Parquet tables, message topics and scratch folders."""
