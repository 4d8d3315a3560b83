"""Structured Streaming jobs: landed pages into the raw store, raw captures into the star."""
