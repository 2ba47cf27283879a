"""Structured Streaming jobs over arriving marketplace records."""
