"""Structured Streaming jobs over mail files as they arrive."""
