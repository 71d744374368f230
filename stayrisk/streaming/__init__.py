"""Structured Streaming jobs that update tables incrementally and are safe to stop at any time."""
