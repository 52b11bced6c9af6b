"""Structured Streaming jobs over the rating feeds."""
