"""Structured Streaming jobs: keyed history upserts and live group standings."""
