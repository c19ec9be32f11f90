"""Queries that decode and maintain raw payloads in the landing zone."""
