"""Structured Streaming maintenance of the session table and the rollups."""
