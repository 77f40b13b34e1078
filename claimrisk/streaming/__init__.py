"""Structured Streaming jobs that incrementally update the claim and provider tables."""
