"""Vital-sign message codec and Structured Streaming jobs."""
