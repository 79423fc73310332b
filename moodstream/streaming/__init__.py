"""Structured Streaming jobs: sources, running totals and archive sinks."""
