"""Structured Streaming jobs over the event message feed."""
