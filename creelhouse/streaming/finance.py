"""Yearly financial totals, updated incrementally from late and out-of-order corrections.

``campaigns`` holds the latest record for each campaign in hash buckets, and ``subtotals`` holds the
sums by bucket and year. Each micro-batch rewrites and re-aggregates the affected buckets. Old
amounts are never subtracted, so replacing even a very large one leaves no residual rounding error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creelhouse.functions.dates import calendar_date
from creelhouse.functions.sql import exprs
from creelhouse.history.changes import NEWEST_FIRST, UNDELIVERED
from creelhouse.operators.records import Records, first_per_key
from creelhouse.storage.versions import Draft, Version, VersionedFolder, bucket_count
from creelhouse.streaming.batches import publish_batches

AMOUNTS = ("recette", "depense", "benefice")

_YEAR_AND_AMOUNT_EXPRS = (
    f"year({calendar_date('campagne_date_debut')}) AS annee",
    *(f"campagne_{name} AS {name}" for name in AMOUNTS),
)


def start_finance_stream(
    campaigns: Records,
    deliveries_df: DataFrame,
    target: VersionedFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish yearly totals after each micro-batch. ``campaigns`` seeds an empty ``target``."""
    if target.current() is None:
        initial_df = campaigns.derive(*_YEAR_AND_AMOUNT_EXPRS, *UNDELIVERED).once()
        with target.publish() as draft:
            draft.write_buckets(
                "campaigns", initial_df, "campagne_id", bucket_count(initial_df)
            )
            _write_totals(draft, _compute_subtotals(draft, draft["campaigns"]))
    updates_df = deliveries_df.selectExpr(
        "campagne_id", *_YEAR_AND_AMOUNT_EXPRS, "extracted_at", "delivery_id"
    )
    return publish_batches(updates_df, target, _process_batch, interval)


def yearly_finance(version: Version) -> DataFrame:
    """Return campaign counts and amounts by start year. Undated campaigns have a null year."""
    return version["totals"]


def _process_batch(batch: DataFrame, draft: Draft) -> None:
    affected_buckets = draft.previous.buckets_of("campaigns", batch)
    combined_df = draft.previous.read_buckets(
        "campaigns", affected_buckets
    ).unionByName(batch)
    latest_df = first_per_key(combined_df, ["campagne_id"], NEWEST_FIRST)
    draft.replace_buckets("campaigns", affected_buckets, latest_df)
    unchanged_df = draft.previous["subtotals"].where(
        ~F.col("bucket").isin(affected_buckets)
    )
    recomputed_df = _compute_subtotals(
        draft, draft.read_buckets("campaigns", affected_buckets)
    )
    _write_totals(draft, unchanged_df.unionByName(recomputed_df))


def _compute_subtotals(draft: Draft, df: DataFrame) -> DataFrame:
    bucketed_df = df.selectExpr(
        "*", f"{draft.bucket('campaigns')} AS bucket", "1L AS campaigns"
    )
    return _sum_by(bucketed_df, "bucket", "annee")


def _write_totals(draft: Draft, subtotals_df: DataFrame) -> None:
    draft.write("subtotals", subtotals_df.hint("rebalance"))
    draft.write("totals", _sum_by(draft["subtotals"], "annee"))


def _sum_by(df: DataFrame, *group_cols: str) -> DataFrame:
    sum_exprs = (f"sum({name}) AS {name}" for name in ("campaigns", *AMOUNTS))
    return df.groupBy(*group_cols).agg(*exprs(*sum_exprs))
