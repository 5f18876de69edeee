"""Readers for the stored tables and for the remote request log."""
