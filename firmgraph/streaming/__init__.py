"""Structured Streaming versions of the discovery, analysis and address phases."""
