"""Structured Streaming versions of the scoring and ingestion jobs."""
