"""Helpers for building Spark SQL expressions from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | int | float | bool | date | None


def literal(value: Value) -> str:
    """Format ``value`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else repr(value)


def literals(values: Iterable[Value]) -> str:
    """Format ``values`` as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods such as ``agg`` and ``groupBy`` that need them."""
    return [F.expr(expression) for expression in expressions]


def explode_rows(columns: Sequence[str], rows: Iterable[Sequence[str | int]]) -> str:
    """Build a generator that explodes an input row into ``rows``, each a list of expressions."""
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in zip(columns, row, strict=True))
        for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )
