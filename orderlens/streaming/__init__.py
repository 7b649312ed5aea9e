"""Structured Streaming jobs and the snapshot tables they publish to."""
