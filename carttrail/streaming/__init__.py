"""Structured Streaming jobs over the event topic and the score log."""
