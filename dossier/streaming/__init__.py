"""Incremental versions of the history blocks on Structured Streaming."""
