"""Structured Streaming jobs. Each persists its tables and its checkpoint in a single store."""
