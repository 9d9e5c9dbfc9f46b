"""Structured Streaming jobs over pageview, session and order streams, and their sink."""
