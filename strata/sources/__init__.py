"""Sources: Parquet exports with row ordinals, CSV, JSON, XML and JDBC readers."""
