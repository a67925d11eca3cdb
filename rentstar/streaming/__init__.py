"""Structured Streaming jobs over the raw sources read as file streams."""
