"""Streaming queries that run until all available input is processed."""
