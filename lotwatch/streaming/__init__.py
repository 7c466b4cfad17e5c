"""Structured Streaming jobs that incrementally update stored tables from incoming feeds."""
