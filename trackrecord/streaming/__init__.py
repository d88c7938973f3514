"""Structured Streaming jobs that update stores incrementally and handle arbitrarily late data."""
