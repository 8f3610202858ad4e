"""Structured Streaming jobs: continuous ingestion and upserts."""
