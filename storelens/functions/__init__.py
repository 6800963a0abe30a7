"""Column-level expressions used across the operators."""
