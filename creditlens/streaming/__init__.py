"""Structured Streaming jobs over invoice and update streams."""
