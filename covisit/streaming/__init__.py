"""Structured Streaming jobs that update visits, counts and lists as views arrive."""
