"""Structured Streaming forms of landing, merging, deduplication and routing."""
