"""Maintenance queries that compact, dump or restore an entire store."""
