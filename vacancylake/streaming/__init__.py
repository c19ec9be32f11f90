"""Structured Streaming jobs that update store tables with exactly-once semantics."""
