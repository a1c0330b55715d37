"""Batch jobs that chain the operators and write tables."""
