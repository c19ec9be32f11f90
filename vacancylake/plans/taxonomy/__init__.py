"""Tagging and taxonomy maintenance queries."""
