"""Skill, salary and employer analytics queries."""
