"""Incremental processing of streaming sources."""
