"""Structured Streaming jobs over the landed raw table."""
