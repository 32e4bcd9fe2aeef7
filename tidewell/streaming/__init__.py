"""Structured Streaming jobs: the listener, the scoring stream and the window-means stream."""
