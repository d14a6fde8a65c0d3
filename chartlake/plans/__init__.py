"""Batch jobs that modify a warehouse."""
