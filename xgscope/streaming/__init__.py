"""Structured Streaming jobs that keep warehouse shots and match verdicts current."""
