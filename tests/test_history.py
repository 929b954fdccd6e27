from __future__ import annotations

from datetime import datetime

import pytest
from creelhouse.history.upsert import merge_deliveries, store_campaigns
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import CAMPAIGNS
from tests.support.compare import assert_same_frames, assert_same_rows
from tests.support.failures import InjectedFailure, failing_after


def campaign(name, **fees):
    return {"campagne_id": name, "campagne_frais_details": [fees] if fees else None}


def make_delivery(delivery_id, extraction_day, record):
    timestamps = {
        "extracted_at": datetime(2026, 10, extraction_day),
        "received_at": datetime(2026, 11, delivery_id),
    }
    return {"delivery_id": delivery_id, **timestamps, **record}


def test_merge_replaces_fee_lines_and_ignores_stale_deliveries(spark, register, target):
    stored = [
        campaign("fixed", glace=1, mat=2),
        campaign("resent"),
        campaign("left", mat=3),
    ]
    deliveries = [
        make_delivery(1, 9, campaign("fixed", glace=5)),
        make_delivery(
            2,
            9,
            campaign("resent") | {"campagne_frais_details": [], "row_hash": "other"},
        ),
        make_delivery(3, 9, campaign("added", vivre=7)),
        make_delivery(4, 2, campaign("resent", divers=99)),
    ]
    source = SourceCatalog(spark, register(campaigns=stored, deliveries=deliveries))
    original = store_campaigns(source[CAMPAIGNS], target)

    with pytest.raises(InjectedFailure):
        merge_deliveries(source.deliveries(), failing_after(CAMPAIGNS.name, target))
    assert target.require().name == original.name

    merged = merge_deliveries(source.deliveries().where("delivery_id < 4"), target)
    assert_same_rows(
        merged[CAMPAIGNS.name]
        .select("campagne_id", "change_kind", "integrated_at")
        .collect(),
        [
            ("fixed", "modified", datetime(2026, 11, 1)),
            ("resent", "unchanged", None),
            ("left", "unchanged", None),
            ("added", "new", datetime(2026, 11, 3)),
        ],
    )
    assert_same_rows(
        merged["campagne_frais"].collect(),
        [("fixed", "glace", 5.0), ("left", "mat", 3.0), ("added", "vivre", 7.0)],
    )

    # Replay the three deliveries, plus a late arrival extracted before the one already applied.
    replayed = merge_deliveries(source.deliveries(), target)
    assert replayed["replacements"].isEmpty()
    for table in (CAMPAIGNS.name, "campagne_frais"):
        assert_same_frames(replayed[table], merged[table])


@pytest.mark.parametrize("merges", [["< 9"], ["< 3", "> 2"], ["> 2", "< 3"]])
def test_merge_result_is_independent_of_batching(spark, register, target, merges):
    stored = [
        campaign(name, mat=1) for name in ("undone", "resent", *map(str, range(30)))
    ]
    deliveries = [
        make_delivery(1, 1, campaign("undone", mat=2)),
        make_delivery(2, 1, campaign("resent", mat=2)),
        make_delivery(3, 2, campaign("undone", mat=1)),
        make_delivery(4, 2, campaign("resent", mat=2)),
        make_delivery(9, 2, campaign("7", mat=2)),
    ]
    source = SourceCatalog(spark, register(campaigns=stored, deliveries=deliveries))
    store_campaigns(source[CAMPAIGNS], target)
    for id_filter in merges:
        batch = source.deliveries().where(
            f"delivery_id {id_filter} AND delivery_id < 9"
        )
        merge_deliveries(batch, target)
    delivered = target.require()[CAMPAIGNS.name].where("delivery_id IS NOT NULL")
    assert_same_rows(
        delivered.select("campagne_id", "change_kind", "integrated_at").collect(),
        [("undone", "unchanged", None), ("resent", "modified", datetime(2026, 11, 4))],
    )
    latest = merge_deliveries(source.deliveries(), target)
    for table in (CAMPAIGNS.name, "campagne_frais"):
        assert (
            latest.tables[table].buckets.count(latest.name) == 1
            and latest[table].count() == 32
        )
