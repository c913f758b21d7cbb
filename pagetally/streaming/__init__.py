"""Structured Streaming jobs over landing dump files."""
