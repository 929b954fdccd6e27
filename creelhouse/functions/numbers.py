"""Null-safe arithmetic. Division by zero returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence


def positive_or_null(value: str) -> str:
    """Return ``value`` if it is positive, otherwise null."""
    return f"IF({value} > 0, {value}, NULL)"


def total(value: str) -> str:
    """Return the aggregate sum of ``value``, with zero instead of a null result."""
    return f"coalesce(sum({value}), 0)"


def sum_across(columns: Sequence[str]) -> str:
    """Return the row-wise sum of ``columns``, ignoring nulls, or null if all are null."""
    sum_expr = " + ".join(f"coalesce({column}, 0)" for column in columns)
    return f"IF(coalesce({', '.join(columns)}) IS NULL, NULL, {sum_expr})"


def percent(numerator: str, denominator: str) -> str:
    return f"try_divide(100D * ({numerator}), {denominator})"


def percent_change(current: str, previous: str) -> str:
    """Return the percentage change. An increase is positive even if ``previous`` is negative."""
    return percent(f"{current} - {previous}", f"abs({previous})")
