"""Structured Streaming jobs that incrementally update a mart as votes arrive."""
