"""Monthly catch weight per fishing zone, updated incrementally as captures arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creelhouse.functions.lists import distinct_values
from creelhouse.functions.numbers import total
from creelhouse.functions.sql import exprs
from creelhouse.model.base import CATCH_MEASURES, Model
from creelhouse.ods.flatten import ZONES
from creelhouse.operators.lookup import lookup
from creelhouse.sources.schemas import CAPTURES
from creelhouse.storage.versions import Draft, VersionedFolder, bucket_count
from creelhouse.streaming.batches import deduplicate_stream, publish_batches

_TOTALS_SCHEMA = (
    "zone_peche_id STRING, month_start DATE, captures BIGINT, weight DOUBLE"
)


def start_zone_weights_stream(
    captures_df: DataFrame,
    model: Model,
    target: VersionedFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish ``totals`` by zone and month after each micro-batch, with dates from ``model``.

    The campaign-to-month lookup is written once, in hash buckets, and each batch reads only the
    buckets it needs. Batches are pre-aggregated by campaign so large campaigns don't skew the join.
    """
    if target.current() is None:
        months_df = model.campaigns("campagne_id", "date_debut").selectExpr(
            "campagne_id", "trunc(date_debut, 'MM') AS month_start"
        )
        with target.publish() as draft:
            draft.write_buckets(
                "months", months_df, "campagne_id", bucket_count(months_df)
            )
            draft.write(
                "totals", target.spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
            )
    with_zones_df = captures_df.where(f"size({CAPTURES.nested}) > 0").selectExpr(
        CAPTURES.id,
        "capture_campagne_id AS campagne_id",
        f"{CATCH_MEASURES['weight']} AS weight",
        f"{distinct_values(ZONES.keys)} AS zones",
    )
    allocations_df = deduplicate_stream(with_zones_df, [CAPTURES.id]).selectExpr(
        "campagne_id",
        "explode(zones) AS zone_peche_id",
        "1L AS captures",
        "weight / size(zones) AS weight",
    )
    return publish_batches(allocations_df, target, _process_batch, interval)


def _process_batch(batch: DataFrame, draft: Draft) -> None:
    draft.keep_the_rest()
    draft.write("batch", _sum_by_zone(batch, "campagne_id"))
    months_df = draft.read_buckets("months", draft.buckets_of("months", draft["batch"]))
    deltas_df = lookup(draft["batch"], months_df, "campagne_id").drop("campagne_id")
    draft.write(
        "totals",
        _sum_by_zone(deltas_df.unionByName(draft.previous["totals"]), "month_start"),
    )


def _sum_by_zone(df: DataFrame, group_col: str) -> DataFrame:
    sum_exprs = (f"{total(name)} AS {name}" for name in ("captures", "weight"))
    return df.groupBy("zone_peche_id", group_col).agg(*exprs(*sum_exprs))
