"""Structured Streaming jobs: feed files picked up as they arrive."""
