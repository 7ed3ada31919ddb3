"""Structured Streaming jobs: check-in visits and hourly event counts."""
