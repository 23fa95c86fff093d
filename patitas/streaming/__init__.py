"""Structured Streaming jobs over the raw tables."""
