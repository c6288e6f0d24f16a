"""Structured Streaming jobs: incremental refresh from the raw table, page
ingest as fetches land, and failure alerts from run events."""
