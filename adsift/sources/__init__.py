"""Readers and writers for input tables, feeds, workbooks and stored tables."""
