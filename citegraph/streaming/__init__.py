"""Structured Streaming jobs over link-scoring requests."""
