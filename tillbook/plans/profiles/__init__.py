"""Column profiles."""
