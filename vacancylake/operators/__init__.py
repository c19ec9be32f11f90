"""Reusable DataFrame transformations. None of them modifies a store."""
