"""Readers and writers for the event log, CSV exports, topic messages and the score log."""
