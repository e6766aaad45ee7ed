"""Structured Streaming jobs over exports that arrive as files in a landing folder."""
