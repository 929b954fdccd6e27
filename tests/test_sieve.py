"""Tests for pre-filtered joins that shuffle only potentially matching rows."""

from __future__ import annotations

import pytest
from creelhouse.operators import sieve
from creelhouse.operators.lookup import lookup
from creelhouse.storage import versions
from tests.support.compare import assert_same_frames
from tests.support.shuffles import count_shuffled_rows


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_sparse_lookup_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(500).selectExpr("nullif(id % 400, 7) AS key", "id")
    lookup_df = spark.range(0, 280, 7).selectExpr(
        "int(nullif(id, 7)) AS key", "-id AS found"
    )
    assert_same_frames(
        sieve.sparse_lookup(df, lookup_df, "key"), lookup(df, lookup_df, "key")
    )


def test_replace_rows_shuffles_unchanged_rows_only_for_compaction(
    spark, target, monkeypatch
):
    with target.publish() as draft:
        draft.write_buckets(
            "t", spark.range(5000).selectExpr("id", "0 AS edition"), "id", 4
        )

    def publish_correction(edition):
        with target.publish() as draft:
            updates_df = spark.range(10, 30).selectExpr("id", f"{edition} AS edition")
            draft.replace_rows("t", spark.range(30), updates_df)

    assert 0 < count_shuffled_rows(spark, lambda: publish_correction(1)) < 500
    assert dict(target.require()["t"].groupBy("edition").count().collect()) == {
        0: 4970,
        1: 20,
    }
    monkeypatch.setattr(versions, "MOST_FILES_PER_BUCKET", 1)
    publish_correction(2)
    assert dict(target.require()["t"].groupBy("edition").count().collect()) == {
        0: 4970,
        2: 20,
    }
    assert len(target.require()["t"].inputFiles()) == 4
