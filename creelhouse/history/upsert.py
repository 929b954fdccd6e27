"""Incremental load of campaigns: upsert later deliveries into the stored records.

Campaigns and fee lines are hash-bucketed by campaign id, and a merge rewrites only the buckets
that contain upserted campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.history.changes import NEWEST_FIRST, UNDELIVERED, content
from creelhouse.ods.flatten import FEE_TABLE, fee_lines
from creelhouse.operators.records import Records, first_per_key
from creelhouse.parallel import run_concurrently
from creelhouse.sources.schemas import CAMPAIGNS
from creelhouse.storage.versions import Version, VersionedFolder, bucket_count


def store_campaigns(campaigns: Records, target: VersionedFolder) -> Version:
    """Publish a snapshot's campaigns and fee lines as the initial state for delivery merges."""
    state = campaigns.once().selectExpr(
        "*",
        *UNDELIVERED,
        f"IF(false, {content(CAMPAIGNS)}, NULL) AS original",
        "'unchanged' AS change_kind",
        "CAST(NULL AS TIMESTAMP_NTZ) AS integrated_at",
    )
    tables = {CAMPAIGNS.name: lambda: state, FEE_TABLE: lambda: fee_lines(campaigns)}
    with target.publish() as draft:
        draft.write_all(
            tables, dict.fromkeys(tables, (CAMPAIGNS.id, bucket_count(state)))
        )
    return draft


def merge_deliveries(deliveries: DataFrame, target: VersionedFolder) -> Version:
    """Upsert the latest delivery of each campaign and publish the result.

    A replaced row records its source delivery and the ``original`` snapshot content.
    ``change_kind`` and ``integrated_at`` are derived from only those two, so the merge is
    idempotent and independent of how deliveries are ordered or batched.
    """
    stored = target.require(CAMPAIGNS.name)
    with target.publish(stored) as draft:
        draft.write("replacements", _get_campaign_updates(deliveries, stored))
        updates = draft["replacements"]
        tables = {
            CAMPAIGNS.name: updates,
            FEE_TABLE: fee_lines(Records(updates, (CAMPAIGNS.id,), has_copies=False)),
        }
        ids = updates.select(CAMPAIGNS.id)
        run_concurrently(
            draft.spark,
            lambda name: draft.replace_rows(name, ids, tables[name]),
            tables,
        )
    return draft


def _get_campaign_updates(deliveries: DataFrame, stored: Version) -> DataFrame:
    """Return the rows to upsert for campaigns whose latest delivery is newer than what is stored."""
    existing = stored.read_buckets(
        CAMPAIGNS.name, stored.buckets_of(CAMPAIGNS.name, deliveries)
    )
    original = f"IF(delivery_id IS NULL, {content(CAMPAIGNS)}, original) AS original"
    existing = existing.selectExpr(
        CAMPAIGNS.id, "(extracted_at, delivery_id) AS applied", original
    )
    return (
        first_per_key(deliveries, [CAMPAIGNS.id], NEWEST_FIRST)
        .join(existing, CAMPAIGNS.id, "left")
        .where("applied.delivery_id IS NULL OR (extracted_at, delivery_id) > applied")
        .selectExpr(
            *CAMPAIGNS.columns,
            "extracted_at",
            "delivery_id",
            "original",
            f"""CASE WHEN original IS NULL THEN 'new'
                     WHEN original != {content(CAMPAIGNS)} THEN 'modified'
                     ELSE 'unchanged' END AS change_kind""",
            "IF(change_kind = 'unchanged', NULL, received_at) AS integrated_at",
        )
    )
