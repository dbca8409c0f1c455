"""Structured Streaming jobs over a folder of broker messages."""
