"""Streaming jobs and keyed upsert tables with exactly-once batch application."""
