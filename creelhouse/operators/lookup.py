"""The many-to-one lookup join used by all facts, marts and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Left join ``df`` to ``table``, which must be unique on the join keys ``on``.

    The join is null-safe, so partially null composite keys still match.

    There is no broadcast hint, because most lookup tables grow with the data. Spark broadcasts
    ``table`` when its size is under the threshold. Above it, adaptive query execution (AQE) splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle. A plain
    ``=`` would reuse the partitioning of a ``table`` just grouped by ``on`` and silently disable
    skew handling. Null-safe keys are partitioned differently, so skew handling always applies.
    """
    key_aliases = {name: f"_found_{name}" for name in on}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined = df.join(
        table.withColumnsRenamed(key_aliases), F.expr(join_condition), "left"
    )
    return joined.drop(*key_aliases.values())
