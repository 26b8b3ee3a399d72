"""Structured Streaming versions of the viewing checks and counts."""
