"""Chain-wide sales analysis."""
