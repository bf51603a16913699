"""Skew-resistant joins, window functions and medians that return exact results."""
