"""Tests that large fact tables are shuffled as little as possible without changing results."""

from __future__ import annotations

import re

import pytest
from creelhouse.operators import salting
from creelhouse.sources.schemas import CAPTURES
from creelhouse.warehouse import facts
from tests.support.shuffles import count_shuffled_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def shuffles_with(capsys):
    """Return a function that counts a plan's shuffles with an input column matching a pattern."""

    def count_shuffles(df, column_pattern):
        df.explain("formatted")
        shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        return sum(
            bool(re.search(rf"\b({column_pattern})#", columns))
            for columns in shuffle_inputs
        )

    return count_shuffles


def test_hot_key_detection_does_not_shuffle_every_key(spark, configure):
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    skewed_df = spark.range(200_000, numPartitions=2).selectExpr(
        "IF(id % 10 = 0, 7, id) AS k"
    )
    joined_df = salting.salted_lookup(
        skewed_df, spark.range(9).selectExpr("id AS k", "id"), "k", skewed_df
    )
    assert count_shuffled_rows(spark, joined_df.selectExpr("sum(id)").collect) < 230_000
