"""Per-order features and Spark ML prediction models."""
