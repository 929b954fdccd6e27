"""Sample a corpus to target mixture weights over a hierarchy such as domain, language, source.

The token budget is allocated top-down. Siblings split their parent's budget by weight, and any
shortfall in one is redistributed to the others; it moves to the parent's siblings only when all are
exhausted. Each leaf fills its budget with full epochs and then a partial epoch in seeded order.
Only DataFrame functions are used, and the texts themselves are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creelhouse.functions.sql import exprs
from creelhouse.operators.lookup import lookup
from creelhouse.operators.salting import salted_lookup
from creelhouse.storage.scratch import ScratchSpace


@dataclass(frozen=True)
class MixtureLevel:
    """Relative weights of the values of a column. Null and unlisted values get ``default``."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, value: Column) -> Column:
        cases = [
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureConfig:
    """Hierarchy levels, ordered from the root, and the sampling budget.

    The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. No document
    is sampled more than ``max_epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def word_count() -> Column:
    """Count whitespace-separated words in ``text`` as a cheap estimate of its token count."""
    return F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+"))


def mix_corpus(
    documents: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Return the sampled rows of ``documents``, once per 0-based ``epoch`` they are sampled in.

    No leaf exceeds its budget, and any unused budget is smaller than its next document. Null is
    grouped like any other value. A null or negative ``token_count`` is treated as 0; such rows are
    sampled in the usual order, but a leaf with no tokens yields no rows. Rows in a leaf that share
    a ``doc_id``, including null, are sampled together. An existing ``epoch`` column is replaced.
    """
    spark = documents.sparkSession
    with ScratchSpace(spark, "mixing") as scratch:
        sizes_df = scratch.save(_get_document_sizes(documents, config, token_count))
        leaves_df = scratch.save(
            _allocate_budgets(sizes_df, config)
            .where("budget > 0")
            .selectExpr(
                "leaf",
                "int(budget DIV tokens) AS epochs",
                "budget % tokens AS rest",
                "ceil(sqrt(documents)) AS bins",
            )
        )
        cutoffs_df = _find_partial_epoch_cutoffs(
            sizes_df, leaves_df, config.seed, scratch
        )
        plan_df = ScratchSpace(spark, "mixture").save(
            lookup(leaves_df.select("leaf", "epochs"), cutoffs_df, "leaf")
        )

    keyed_df = documents.select(
        _leaf_column(config), "doc_id", F.struct("*").alias("row")
    )
    joined_df = salted_lookup(keyed_df, plan_df, "leaf", keyed_df, spread_by="doc_id")
    draws_expr = (
        f"epochs + if({_sampling_order_expr(config.seed)} <= last_turn, 1, 0) AS draws"
    )
    sampled_df = joined_df.selectExpr("row", draws_expr).where("draws > 0")
    input_columns = [
        F.col("row")[name].alias(name) for name in documents.drop("epoch").columns
    ]
    return sampled_df.select(
        *input_columns, F.expr("explode(sequence(0, draws - 1)) AS epoch")
    )


def compute_leaf_budgets(
    documents: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    """Return the ``documents`` and ``tokens`` counts and the ``budget`` for each ``leaf``."""
    sizes_df = ScratchSpace(documents.sparkSession, "mixing").save(
        _get_document_sizes(documents, config, token_count)
    )
    return _allocate_budgets(sizes_df, config)


def _leaf_column(config: MixtureConfig) -> Column:
    return F.array(
        *(F.col(level.column).cast("string") for level in config.levels)
    ).alias("leaf")


def _sampling_order_expr(seed: int) -> str:
    """Return the SQL sort key that orders documents within a leaf's partial epoch."""
    return f"struct(xxhash64({seed}L, epochs, doc_id) AS lot, doc_id)"


def _get_document_sizes(
    documents: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    size = F.greatest(token_count.cast("bigint"), F.lit(0)).alias("tokens")
    return documents.select(_leaf_column(config), "doc_id", size)


def _allocate_budgets(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the token budget level by level, using only one row per tree node."""
    weights = [
        level.weight_of(F.col("leaf")[depth])
        for depth, level in enumerate(config.levels)
    ]
    leaves_df = (
        sizes_df.groupBy("leaf")
        .agg(*exprs("count(*) AS documents", "sum(tokens) AS tokens"))
        .withColumn("weights", F.array(*weights))
        .selectExpr(
            "*",
            f"if(array_min(weights) > 0, tokens * {config.max_epochs}, 0) AS supply",
        )
    )
    total_budget = (
        F.sum("tokens") * config.share
        if config.tokens is None
        else F.lit(config.tokens)
    )
    budgets_df = leaves_df.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        total_budget.cast("double").alias("budget")
    )
    for depth in range(len(config.levels)):
        children_df = (
            leaves_df.where("supply > 0")
            .groupBy(F.slice("leaf", 1, depth + 1).alias("child"))
            .agg(*exprs("sum(supply) AS supply", f"max(weights[{depth}]) AS weight"))
            .withColumn("node", F.slice("child", 1, depth))
        )
        budgets_df = _allocate_sibling_budgets(children_df.join(budgets_df, "node"))
    # Add an epsilon before flooring so that floating-point error does not drop a token.
    return lookup(leaves_df, budgets_df.toDF("leaf", "budget"), "leaf").selectExpr(
        "leaf", "documents", "tokens", "coalesce(floor(budget + 1e-6), 0) AS budget"
    )


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Split a parent's budget by water-filling: each child gets ``min(supply, weight * level)``.

    Children saturate in order of supply / weight. Each child's candidate level assumes that only
    the preceding children are saturated, and the maximum candidate is the actual level.
    """
    preceding_supply = (
        "sum(supply) OVER (PARTITION BY node ORDER BY supply / weight, child) - supply"
    )
    remaining_weight = (
        "sum(weight) OVER (PARTITION BY node ORDER BY supply / weight DESC, child DESC)"
    )
    levels_df = children_df.selectExpr(
        "*", f"(budget - ({preceding_supply})) / {remaining_weight} AS level"
    )
    allocation_expr = "least(supply, weight * max(level) OVER (PARTITION BY node))"
    return levels_df.selectExpr("child", allocation_expr).toDF("node", "budget")


def _find_partial_epoch_cutoffs(
    sizes_df: DataFrame, leaves_df: DataFrame, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Find each leaf's ``last_turn``, the last sort key within the budget left after full epochs.

    The n documents are split into about sqrt(n) bins by sort key range. A running sum over the bins
    finds the one where the budget runs out, and only that bin's documents are sorted.
    """
    binned_df = (
        salted_lookup(sizes_df, leaves_df, "leaf", sizes_df)
        .where("rest > 0")
        .selectExpr(
            "leaf", "tokens", "rest", "bins", f"{_sampling_order_expr(seed)} AS turn"
        )
        .withColumn("bin", F.expr("floor(turn.lot / pow(2, 64) * bins)"))
    )
    bin_totals_df = scratch.save(
        binned_df.groupBy("leaf", "bin", "rest")
        .agg(*exprs("sum(tokens) AS size", "max(turn) AS turn"))
        .selectExpr(
            "*", "rest + size - sum(size) OVER (PARTITION BY leaf ORDER BY bin) AS room"
        )
        .where("room >= 0")
    )
    cutoff_bins_df = bin_totals_df.where("room < size").select("leaf", "bin", "room")
    running_total = "sum(tokens) OVER (PARTITION BY leaf, bin ORDER BY turn) AS size"
    cutoff_docs_df = binned_df.join(cutoff_bins_df, ["leaf", "bin"]).selectExpr(
        "leaf", "turn", "room", running_total
    )
    within_budget_df = (
        bin_totals_df.select(*cutoff_docs_df.columns)
        .union(cutoff_docs_df)
        .where("size <= room")
    )
    return within_budget_df.groupBy("leaf").agg(F.max("turn").alias("last_turn"))
