"""Structured Streaming jobs over incoming files, with exactly-once semantics across restarts."""
