"""Structured Streaming versions of the collection merges."""
