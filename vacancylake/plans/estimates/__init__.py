"""Queries based on sketches and machine learning models."""
