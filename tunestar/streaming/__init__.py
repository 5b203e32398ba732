"""Structured Streaming jobs over landed log files and raw log lines."""
