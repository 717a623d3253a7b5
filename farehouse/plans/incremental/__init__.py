"""Incremental loads into stored tables. Each delivery is identified by name and applied exactly once."""
