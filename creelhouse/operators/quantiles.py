"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in one task's memory.
Here, a first pass builds a fine-grained histogram to find the few bins containing the target ranks.
A second pass sorts only the distinct values in those bins. Neither pass shuffles the input rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.functions.sql import exprs
from creelhouse.operators.reshape import join_summaries

# Bins are log-scaled, giving each a relative width of about 0.006 % regardless of the unit.
_BIN_EXPR = "floor(signum(_value) * log1p(abs(_value)) * 16384)"


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    *,
    few_values: bool = False,
) -> DataFrame:
    """Return one row per group with a column per named quantile of ``value_col``, ignoring nulls.

    Quantile p is interpolated at position p * (n - 1) among the n sorted values. ``by`` must have
    bounded cardinality, such as calendar years, since two bins per group and quantile are
    broadcast. ``few_values`` skips the first pass for low-cardinality values such as ages or days.
    """
    values = df.selectExpr(*by, f"double({value_col}) AS _value")
    if few_values:
        ranked = _cumulative_counts(values, by, "_value")
    else:
        ranked = _counts_in_quantile_bins(values, by, list(quantiles.values()))
    quantile_exprs = (
        f"{_interpolation_expr(p)} AS {name}" for name, p in quantiles.items()
    )
    return ranked.where("_count > 0").groupBy(*by).agg(*exprs(*quantile_exprs))


def summarise(
    df: DataFrame,
    metrics: Mapping[str, str | float],
    quantiles_of: str,
    by: Sequence[str] = (),
    *,
    few_values: bool = False,
) -> DataFrame:
    """Compute ``metrics`` per group. Each is a SQL aggregate or an exact quantile's probability."""
    agg_exprs = (
        f"{spec} AS {name}" for name, spec in metrics.items() if isinstance(spec, str)
    )
    quantiles = {
        name: spec for name, spec in metrics.items() if not isinstance(spec, str)
    }
    return join_summaries(
        df.groupBy(*by).agg(*exprs(*agg_exprs)),
        exact_quantiles(df, quantiles_of, quantiles, by, few_values=few_values),
        by=by,
    ).selectExpr(*by, *metrics)


def _counts_in_quantile_bins(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Like ``_cumulative_counts`` by value, but only for bins that contain a target rank."""
    binned = values.selectExpr("*", f"{_BIN_EXPR} AS _cell")
    bin_key = f"struct({', '.join([*by, '_cell'])})"
    target_bins = (
        _cumulative_counts(binned, by, "_cell")
        .where(
            " OR ".join(
                _contains_rank_expr(round_fn, p)
                for p in probabilities
                for round_fn in ("floor", "ceil")
            )
        )
        .selectExpr(f"{bin_key} AS _wanted", "_before AS _before_cell", "_all")
    )
    counts = (
        binned.join(F.broadcast(target_bins), F.expr(f"{bin_key} = _wanted"))
        .groupBy(*by, "_before_cell", "_all", "_value")
        .agg(*exprs("count(*) AS _count"))
    )
    window_spec = f"PARTITION BY {', '.join([*by, '_before_cell'])} ORDER BY _value"
    return counts.selectExpr(
        "*", f"_before_cell + sum(_count) OVER ({window_spec}) - _count AS _before"
    )


def _cumulative_counts(
    values: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Count values per group and ``order_col``, adding the preceding count and the group total."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    counts = values.groupBy(*by, order_col).agg(*exprs("count(_value) AS _count"))
    return counts.selectExpr(
        "*",
        f"sum(_count) OVER ({partition_clause} ORDER BY {order_col}) - _count AS _before",
        f"sum(_count) OVER ({partition_clause}) AS _all",
    )


def _contains_rank_expr(round_fn: str, probability: float) -> str:
    rank = f"{round_fn}({probability}D * (_all - 1))"
    return f"(_before <= {rank} AND {rank} < _before + _count)"


def _interpolation_expr(probability: float) -> str:
    low, high = (
        f"max(IF({_contains_rank_expr(round_fn, probability)}, _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * ({probability}D * (max(_all) - 1) % 1)"
