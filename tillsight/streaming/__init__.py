"""Structured Streaming forms of the event and alert jobs, with batch equivalents."""
