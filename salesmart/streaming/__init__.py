"""Structured Streaming jobs: ingest of extracts and continuously updated aggregates."""
