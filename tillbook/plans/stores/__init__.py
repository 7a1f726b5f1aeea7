"""Per-store sales analysis."""
