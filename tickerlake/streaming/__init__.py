"""Structured Streaming jobs: the continuous load of landed vendor files."""
