"""Structured Streaming jobs that keep the cleaned feeds, warehouse and marts current."""
