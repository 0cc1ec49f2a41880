"""Structured Streaming jobs for the snapshot feed and the score log."""
