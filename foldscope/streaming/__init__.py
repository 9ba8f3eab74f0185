"""Structured Streaming jobs that follow live tool output, bucket listings, run logs and metrics."""
