"""Structured Streaming jobs over delivered ratings."""
