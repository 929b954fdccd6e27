from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from creelhouse.operators.clustering import k_means
from creelhouse.operators.components import connected_components
from creelhouse.operators.lookup import lookup
from creelhouse.operators.numbering import rank_all, rank_top, add_surrogate_keys
from creelhouse.operators.quantiles import exact_quantiles
from creelhouse.operators.records import Records, first_per_key
from creelhouse.operators.reshape import literal_table, row_counts, with_share
from creelhouse.storage.scratch import ScratchSpace
from tests.support.compare import assert_same_rows


def test_records_are_deduplicated_by_key_not_value(spark):
    df = literal_table(
        spark, ["id", "kilos"], [("a", 5), ("a", 5), ("b", 5), ("c", None)]
    )
    assert_same_rows(
        Records(df, ("id",)).once("kilos").collect(), [(5,), (5,), (None,)]
    )


def test_first_per_key(spark):
    df = literal_table(spark, ["id", "at"], [("a", 1), ("a", 2), ("a", 2), (None, 7)])
    assert_same_rows(
        first_per_key(df, ["id"], "at DESC").collect(), [("a", 2), (None, 7)]
    )


def test_lookup_is_null_safe_and_keeps_unmatched_rows(spark):
    df = literal_table(
        spark, ["a", "b"], [("x", None), ("x", ""), (None, None), ("y", "z")]
    )
    lookup_df = literal_table(
        spark, ["a", "b", "found"], [("x", None, 1), ("x", "", 2)]
    )
    assert_same_rows(
        lookup(df, lookup_df, "a", "b").collect(),
        [("x", None, 1), ("x", "", 2), (None, None, None), ("y", "z", None)],
    )


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark, configure):
    members = spark.range(40_000).selectExpr("nullif(string(id), '7') AS name")
    keys = dict(add_surrogate_keys(members, "key", ["name"]).collect())
    assert sorted(keys) == list(range(1, 40_001))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        dict(add_surrogate_keys(members.repartition(5), "key", ["name"]).collect())
        == keys
    )


def test_ranks_break_ties_by_code_point(spark):
    labels = ["", "a", "ab", "abc", "abd", "B", "é", "～", "🐟"]
    rows = [(label, count) for count in (9, 2) for label in sorted(labels)]
    df = literal_table(spark, ["label", "n"], random.Random(0).sample(rows, len(rows)))
    expected = [(*row, rank) for rank, row in enumerate(rows, 1)]
    assert_same_rows(rank_all(df, "n", "label").collect(), expected)
    top_df = rank_top(df, 10, "n", "label").select("label", "n", "rank_no")
    assert_same_rows(top_df.collect(), expected[:10])


@pytest.mark.parametrize("few_values", [False, True])
def test_exact_quantiles_match_numpy(spark, few_values):
    rng = np.random.default_rng(0)
    groups = {
        "one value": [4.5],
        "two values": [-1e300, 1e300],
        "all equal": [7.0] * 10,
        "about zero": [-1e-300, -0.0, 0.0, 1e-300, 5e-324],
        "one cell": list(1e9 + rng.random(101)),
        "spread": list(rng.standard_cauchy(400) * 1e4),
        None: list(rng.integers(-3, 3, 50).astype(float)),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = literal_table(
        spark, ["name", "x"], [*rows, ("spread", None), ("no value", None)]
    )
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1}
    assert_same_rows(
        exact_quantiles(
            df, "x", probabilities, ["name"], few_values=few_values
        ).collect(),
        [
            (name, *np.quantile(x, list(probabilities.values())).tolist())
            for name, x in groups.items()
        ],
    )


def test_shares_are_null_when_total_is_zero(spark):
    def compute_shares(*weights):
        df = literal_table(spark, ["weight"], [[weight] for weight in weights])
        return dict(with_share(df, "weight", "pct").collect())

    assert compute_shares(1, 3) == {1: 25, 3: 75}
    assert compute_shares(1, -1) == {1: None, -1: None}


def test_row_counts_include_empty_tables(spark):
    counts = row_counts({"none": spark.range(0), "three": spark.range(3)})
    assert dict(counts.collect()) == {"none": 0, "three": 3}


def _group_by_component(pairs):
    members = defaultdict(set)
    for member, group in pairs:
        members[group].add(member)
    return {frozenset(group) for group in members.values()}


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(200)]
    star = [("hub", f"s{n}") for n in range(150)]
    ring = [(f"r{n}", f"r{(n + 1) % 30}") for n in range(30)]
    ignored = [("alone", "alone"), ("hub", None), (None, None)]
    edges = literal_table(spark, ["a", "b"], chain + star + ring + ring + ignored)
    actual = connected_components(edges, links_per_task=40).collect()
    expected = {
        frozenset(node for edge in component for node in edge)
        for component in (chain, star, ring)
    }
    assert _group_by_component(actual) == expected
    assert len(actual) == sum(map(len, expected))


def _run_k_means(spark, vectors, k):
    """Run k-means with every vector initially assigned to the last cluster."""
    rows = [
        (item, *entry, k)
        for item, vector in vectors.items()
        for entry in vector.items()
    ]
    points = literal_table(spark, ["item", "feature", "value", "cluster"], rows)
    return k_means(points, k, ScratchSpace(spark, "test")).members.collect()


def test_k_means_fills_empty_clusters_and_finds_well_separated_groups(spark):
    vectors = {
        f"{name}{n}": {name: 1 - n / 50, "z": n / 50}
        for name in "abc"
        for n in range(3)
    }
    members = _run_k_means(spark, vectors, 3)
    assert _group_by_component(
        (m.item, m.cluster) for m in members
    ) == _group_by_component((v, v[0]) for v in vectors)


def test_k_means_returns_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    mixed = {"a": 1 / 3, "b": 2 / 3}
    members = _run_k_means(
        spark, {"x": mixed, "y": mixed, "z": mixed, "w": {"a": 1.0}}, 6
    )
    assert _group_by_component((m.item, m.cluster) for m in members) == {
        frozenset("xyz"),
        frozenset("w"),
    }
    assert {m.cluster for m in members} == {1, 2}
    assert max(m.distance for m in members) < 1e-6
