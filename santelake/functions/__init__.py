"""Scalar column functions: UTC calendar helpers, slots, JSON payloads, casts."""
