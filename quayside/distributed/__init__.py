"""Skew-resistant joins, running totals and graph algorithms."""
