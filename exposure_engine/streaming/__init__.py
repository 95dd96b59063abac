"""Structured Streaming jobs over the job status log."""
