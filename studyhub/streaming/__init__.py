"""Structured Streaming jobs over landed pages and the raw store."""
