"""Structured Streaming jobs over arriving hourly counts and feed pages."""
