"""Core utilities for skew-resistant joins, window functions and graph algorithms."""
