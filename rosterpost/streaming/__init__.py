"""Streaming jobs that keep tables up to date regardless of file arrival order, batching or restarts."""
