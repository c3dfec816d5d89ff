"""Structured Streaming jobs that keep history and live reports current."""
