"""Readers for the raw extracts, staging of the feeds, and table storage."""
