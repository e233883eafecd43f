"""Incremental Structured Streaming jobs."""
