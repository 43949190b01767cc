"""Reusable DataFrame transformations that are safe for skewed inputs with hot keys."""
