"""Structured Streaming jobs that incrementally update tables from API pages and observations."""
