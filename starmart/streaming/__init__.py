"""Structured Streaming jobs over extract files as they land."""
