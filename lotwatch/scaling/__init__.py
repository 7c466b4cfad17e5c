"""Skew-resistant joins, ordering operations and graph algorithms."""
