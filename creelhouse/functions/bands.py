"""Binning of numeric values into labelled ranges."""

from __future__ import annotations

from dataclasses import dataclass

from creelhouse.functions.sql import literals


@dataclass(frozen=True)
class Bands:
    """Contiguous bands whose boundaries are the ascending ``limits``.

    A value equal to a boundary belongs to the upper band, unless ``closed_above`` is set.
    """

    labels: tuple[str, ...]
    limits: tuple[float, ...]
    closed_above: bool = False

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.limits) + 1:
            raise ValueError("there must be one limit between every two labels")

    def number(self, value: str) -> str:
        """Return the 1-based band index of ``value``, or null if ``value`` is null."""
        operator = "<=" if self.closed_above else "<"
        when_clauses = " ".join(
            f"WHEN {value} {operator} {limit} THEN {index}"
            for index, limit in enumerate(self.limits, 1)
        )
        return (
            f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN {len(self.labels)} END"
        )

    def label(self, value: str) -> str:
        return f"elt({self.number(value)}, {literals(self.labels)})"
