"""Structured Streaming jobs whose results are unaffected by late data, duplicates or restarts."""
