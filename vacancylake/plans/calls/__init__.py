"""Queries that apply worker calls to the store in bulk."""
