"""Parquet table storage: partition layouts and range, snapshot and merge writes."""
