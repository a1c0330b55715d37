"""Structured Streaming jobs: broker messages to the raw table, raw table to the cleaned table."""
