"""Idempotent writers for files, change requests and state."""
