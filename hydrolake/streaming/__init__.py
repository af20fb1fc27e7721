"""Structured Streaming jobs: continuous validation, running counts, latest state, landing."""
