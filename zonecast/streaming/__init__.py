"""Structured Streaming versions of the incident feed jobs."""
