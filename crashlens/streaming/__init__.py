"""Structured Streaming jobs over landing folders of crash deliveries."""
