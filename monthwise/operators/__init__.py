"""Reusable DataFrame transformations that operate on all series at once."""
