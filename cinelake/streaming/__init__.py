"""Structured Streaming jobs that keep per-film aggregates current."""
