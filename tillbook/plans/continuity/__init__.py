"""Completeness checks for the daily time series."""
