"""Structured Streaming jobs over the extract and raw tables."""
