"""Structured Streaming forms of the sync and of the activity rollups."""
