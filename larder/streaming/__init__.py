"""Structured Streaming jobs that update tables incrementally with each micro-batch."""
