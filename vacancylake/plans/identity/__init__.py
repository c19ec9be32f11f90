"""Queries for duplicate ad detection and employer entity resolution."""
