"""Structured Streaming jobs: topic landing, the discard soak and streaming aggregates."""
