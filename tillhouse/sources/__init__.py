"""Data ingestion: source systems, watermarks, extracts and the landing zone."""
