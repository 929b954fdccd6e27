"""Consecutive row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Surrogate keys depend on this value: changing it renumbers every dimension.
KEY_BUCKETS = 16384


def number_rows(
    df: DataFrame, output_col: str, bucket_expr: str, order_by: str
) -> DataFrame:
    """Prepend a column numbering the rows 1..n by ``bucket_expr`` and then ``order_by``.

    Buckets are numbered in parallel. Only their sizes, one row per bucket, go to a single task to
    compute the offsets. Nothing depends on partitioning or sampling, so the result is
    deterministic across task retries and reruns.
    """
    # Sorting by every column stops Catalyst from pruning columns in the bucket-size branch,
    # so both branches share one shuffle and ``df`` is computed once.
    window_spec = f"PARTITION BY _bucket ORDER BY {', '.join([order_by, *df.columns])}"
    numbered = df.selectExpr("*", f"{bucket_expr} AS _bucket").selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS _place"
    )
    offsets = (
        numbered.groupBy("_bucket")
        .agg(F.expr("max(_place) AS _size"))
        .selectExpr("_bucket", "sum(_size) OVER (ORDER BY _bucket) - _size AS _offset")
    )
    return numbered.join(offsets, "_bucket").selectExpr(
        f"_offset + _place AS {output_col}", *df.columns
    )


def add_surrogate_keys(
    df: DataFrame,
    output_col: str,
    natural_key: Sequence[str],
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive surrogate keys from 1, bucketed evenly by a hash of ``natural_key``.

    Rows that share a natural key get adjacent keys in ``then_by`` order.
    """
    bucket_expr = f"xxhash64({', '.join(natural_key)}) & {KEY_BUCKETS - 1}"
    return number_rows(df, output_col, bucket_expr, ", ".join([*natural_key, *then_by]))


def rank_all(df: DataFrame, count_col: str, label_col: str) -> DataFrame:
    """Add ``rank_no`` to every row by descending ``count_col``, breaking ties by ``label_col``."""
    ranked = number_rows(
        df, "rank_no", f"struct(-{count_col}, left({label_col}, 2))", label_col
    )
    return ranked.selectExpr(*df.columns, "int(rank_no) AS rank_no")


def rank_top(df: DataFrame, n: int, measure: str, label_col: str) -> DataFrame:
    """Return the top ``n`` rows by ``measure`` with their rank, breaking ties by ``label_col``."""
    top_n = df.orderBy(F.desc(measure), label_col).limit(n)
    return top_n.selectExpr(
        f"row_number() OVER (ORDER BY {measure} DESC, {label_col}) AS rank_no", "*"
    )
