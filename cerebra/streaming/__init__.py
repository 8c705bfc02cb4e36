"""Structured Streaming jobs over the sample stream."""
