"""Structured Streaming jobs that incrementally update the gap tables."""
