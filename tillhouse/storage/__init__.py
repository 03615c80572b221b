"""Parquet table storage, written by Spark and committed atomically."""
