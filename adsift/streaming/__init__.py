"""Structured Streaming jobs. Each processes the available input files and returns its persisted result."""
