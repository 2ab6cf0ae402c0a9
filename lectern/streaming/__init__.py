"""Structured Streaming jobs: the view topic and view-log files."""
