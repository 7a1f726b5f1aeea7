"""Fast approximate statistics using data sketches."""
