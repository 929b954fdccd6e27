"""Physical plan checks for scalability on large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from creelhouse.analytics import queries as analytics
from creelhouse.ingest import queries as ingest
from creelhouse.marts import queries as marts
from creelhouse.operators import salting
from creelhouse.operators.lookup import lookup
from creelhouse.operators.records import first_per_key
from creelhouse.report import queries as report
from creelhouse.warehouse import queries as warehouse
from tests.support.compare import assert_same_frames

# Simulate large-scale data: disable automatic broadcasts and lower the skew threshold to 100 kB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "9999", **LARGE_SCALE_CONF})


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_uses_skew_join_against_table_grouped_by_join_key(spark, hot_key):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key").groupBy("key").count()
    result_df = lookup(skewed_df, lookup_df, "key").selectExpr(
        "count(*)", "max(payload)", "sum(count)"
    )
    assert result_df.collect()[0][0] == 300_000
    assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salting_balances_partitions_without_aqe(spark, configure, hot_key):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(300_000, numPartitions=20).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS k"
    )
    lookup_df = spark.range(1000).selectExpr("id AS k", "id AS found")
    joined_df = salting.salted_lookup(skewed_df, lookup_df, "k", skewed_df)
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 30_000
    assert_same_frames(
        *(
            df.groupBy("found").count()
            for df in (joined_df, lookup(skewed_df, lookup_df, "k"))
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.page_chain_check,
        warehouse.fact_card,
        warehouse.fact_capture,
        warehouse.warehouse_integrity_controls,
        marts.mart_campaign_performance,
        marts.mart_campaign_species,
        marts.mart_campaign_fees,
        report.kpi_captures,
        analytics.campaigns_at_sea_daily,
        analytics.fishery_activity,
    ],
)
def test_queries_use_equi_joins_and_broadcast_only_bounded_tables(spark, sample, query):
    plan = get_executed_plan(query(spark, sample))
    assert not re.search("NestedLoop|CartesianProduct|EvalPython", plan)
    # Only the fee labels or a list of hot keys bounded by a limit may be broadcast.
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n(.*)", plan)
    assert all(
        re.search(r"frais_id#\d+ INSET|TakeOrderedAndProject", node)
        for node in broadcast_inputs
    )


def test_indicator_query_prunes_columns_and_pushes_down_filters(spark, sample):
    plan = get_executed_plan(report.campaigns_by_month(spark, sample))
    assert "ReadSchema: struct<campagne_id:string,campagne_date_debut:date>" in plan
    assert "GreaterThanOrEqual(campagne_date_debut,1990-01-01)" in plan


def test_year_to_date_comparison_pushes_down_date_filter(spark, sample):
    plan = get_executed_plan(report.year_to_date_comparison(spark, sample))
    assert "GreaterThanOrEqual(campagne_date_debut,2025-01-01)" in plan


def test_medians_avoid_buffering_a_group_in_one_task(spark, sample):
    assert "percentile" not in get_executed_plan(
        report.fisher_profit_summary(spark, sample)
    )


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(first_per_key(df, ["key"], "id"))
    )


@pytest.mark.parametrize(
    ("query", "costly_step"),
    [
        (warehouse.dim_species, "FileScan"),
        (report.weight_by_zone, "FileScan"),
        (ingest.page_chain_check, "parseJson"),
    ],
)
def test_plan_branches_reuse_expensive_step(spark, sample, query, costly_step):
    result_df = query(spark, sample)
    result_df.collect()
    assert get_executed_plan(result_df).count(costly_step) == 1


@pytest.mark.parametrize(
    "query", [ingest.campaign_records_typed, ingest.source_property_audit]
)
def test_page_bodies_are_not_shuffled(spark, sample, query, capsys):
    query(spark, sample).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("body#" in columns for columns in shuffle_inputs)


def test_kpi_band_reads_growing_sources_from_materialized_tables(spark, sample):
    kpi_df = report.report_kpi_band(spark, sample)
    file_names = {file.rpartition("/")[2] for file in kpi_df.inputFiles()}
    assert {name for name in file_names if not name.startswith("part-")} == {
        "frais.parquet"
    }
