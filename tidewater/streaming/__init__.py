"""Structured Streaming jobs and the helper that runs them over finite input."""
