"""Queries for ad and board history and for collector health."""
