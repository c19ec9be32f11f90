"""Readers for raw payloads and taxonomy files, and the storage layer for results."""
