"""Sinks: Parquet layers, reject CSVs, JDBC tables and run audit records."""
