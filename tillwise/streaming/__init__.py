"""Structured Streaming jobs that count every row exactly once, including late-arriving data."""
