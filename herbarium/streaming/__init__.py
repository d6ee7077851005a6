"""Structured Streaming jobs over arriving staging files and request logs."""
