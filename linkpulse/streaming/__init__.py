"""Structured Streaming jobs over the click topic and the request log."""
