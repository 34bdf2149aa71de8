"""Restartable Structured Streaming jobs over incoming rating files and feed deliveries."""
