"""Structured Streaming jobs: continuous message loading and running counts."""
