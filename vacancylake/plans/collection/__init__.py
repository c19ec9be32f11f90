"""Queries for the collection cycle and its individual steps."""
