"""Structured Streaming jobs over invoice lines and request logs."""
