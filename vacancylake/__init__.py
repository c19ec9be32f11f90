"""Collect, store, search and analyse job ads from several job boards with Spark."""

__version__ = "0.1.0"
