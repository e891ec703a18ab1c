"""Structured Streaming jobs over the lead event log."""
