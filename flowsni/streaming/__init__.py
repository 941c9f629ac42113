"""Structured Streaming jobs: live label counts, live scoring and live log conversion."""
