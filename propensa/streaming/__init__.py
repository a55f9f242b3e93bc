"""Structured Streaming versions of the activity and lookup jobs."""
