"""Structured Streaming jobs that read from the landing directory and the play log."""
