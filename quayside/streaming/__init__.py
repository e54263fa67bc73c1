"""Structured Streaming jobs. Results don't depend on arrival order, batching or restarts."""
