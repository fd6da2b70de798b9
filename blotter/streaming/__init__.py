"""Structured Streaming jobs over incident extracts arriving as files."""
