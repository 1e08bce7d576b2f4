"""Structured Streaming jobs over landed bars arriving as files."""
