"""Deduplication helpers for tables that may contain duplicate records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from creelhouse.functions.sql import exprs

# With at least this many columns, sorting rows by key is cheaper than hashing every column.
_WIDE_COLUMN_THRESHOLD = 10


@dataclass(frozen=True)
class Records:
    """Rows identified by ``key``. With ``has_copies``, rows sharing a key are exact duplicates.

    Deduplication requires a shuffle, and Catalyst cannot prune columns through a DISTINCT. It is
    therefore deferred past projections and filters until the caller selects its columns. This
    keeps the scan and the shuffle as narrow as possible, and even heavily duplicated records are
    collapsed map-side.
    """

    frame: DataFrame
    key: tuple[str, ...]
    has_copies: bool = True

    def derive(self, *expressions: str) -> Records:
        """Select the key columns and the given row-level expressions."""
        return replace(self, frame=self.frame.selectExpr(*self.key, *expressions))

    def where(self, condition: str) -> Records:
        return replace(self, frame=self.frame.where(condition))

    def children(self, df: DataFrame, child_key: str) -> Records:
        """Wrap rows exploded from these records, extending the key with ``child_key``."""
        return replace(self, frame=df, key=(*self.key, child_key))

    def once(self, *columns: str) -> DataFrame:
        """Return deduplicated records with the given columns (all columns by default)."""
        columns = columns or tuple(self.frame.columns)
        if not self.has_copies:
            return self.frame.selectExpr(*columns)
        extra_key_cols = [name for name in self.key if name not in columns]
        df = self.frame.selectExpr(*extra_key_cols, *columns)
        is_wide = len(columns) >= _WIDE_COLUMN_THRESHOLD
        deduplicated = (
            first_per_key(df, self.key, self.key[0]) if is_wide else df.distinct()
        )
        return deduplicated.drop(*extra_key_cols) if extra_key_cols else deduplicated


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by the SQL clause ``order_by``.

    Spark plans this filter as a window group limit before the shuffle, so each map task emits at
    most one row per key, even for hot keys.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_expr).where("_place = 1").drop("_place")


def deduplicate_before_agg(df: DataFrame) -> DataFrame:
    """Deduplicate rows before a ``max`` aggregation over heavily repeated strings.

    That aggregation is sort-based, whereas DISTINCT is hash-based. Catalyst would remove a plain
    DISTINCT as redundant and still sort every row.
    """
    return df.groupBy(*exprs(*df.columns)).count().where("count > 0").drop("count")
