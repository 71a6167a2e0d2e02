"""Structured Streaming jobs that keep the daily and per-user tables up to date."""
