"""Structured Streaming jobs that update stored tables incrementally and accept arbitrarily late data."""
