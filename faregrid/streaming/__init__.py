"""Structured Streaming versions of ingestion, cleaning and the marts."""
