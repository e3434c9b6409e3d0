"""Structured Streaming jobs that update results incrementally as records arrive."""
