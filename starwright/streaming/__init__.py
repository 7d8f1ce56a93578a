"""Structured Streaming feeds into the warehouse operators."""
