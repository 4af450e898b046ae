"""Structured Streaming jobs: feed ingest into every sink, and stream reports."""
