"""Structured Streaming jobs that keep snapshots current and log online lookups."""
