"""Batch jobs that update a store or publish files for downstream consumers."""
