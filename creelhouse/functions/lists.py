"""Helpers for array columns. A null array is treated as empty."""

from __future__ import annotations


def or_empty(array_expr: str) -> str:
    return f"coalesce({array_expr}, array())"


def distinct_values(array_expr: str) -> str:
    """Return the distinct non-null elements of an array."""
    return f"array_except({or_empty(array_expr)}, array(NULL))"
