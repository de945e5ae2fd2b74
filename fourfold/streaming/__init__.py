"""Structured Streaming jobs: metric totals and summaries, and live beat landmarks."""
