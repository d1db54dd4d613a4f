"""Read-only reports. Each takes a SparkSession and a data directory (or a table store)."""
