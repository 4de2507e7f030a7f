"""Incremental jobs on Structured Streaming: files are processed once, restarts resume."""
