"""Restartable Structured Streaming jobs over a landing folder of intake lines."""
