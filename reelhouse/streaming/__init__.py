"""Structured Streaming jobs over the session and mention feeds."""
