"""Structured Streaming jobs that consume the rating message topic."""
