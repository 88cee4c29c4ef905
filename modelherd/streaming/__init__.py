"""Structured Streaming forms of ingestion, scoring and monitoring."""
