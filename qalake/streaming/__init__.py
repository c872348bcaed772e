"""Structured Streaming jobs over the question topic and the shard landing folder."""
