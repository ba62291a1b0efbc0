"""Structured Streaming jobs over the salary change feed and the session log."""
