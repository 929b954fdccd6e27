"""K-means clustering of sparse vectors stored as (``item``, ``feature``, ``value``) rows.

Centroids are also a DataFrame, with one row per feature, so neither items nor features have to fit
on one machine. Results are deterministic: there is no random initialisation, and near-ties are
broken by cluster ID.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from creelhouse.functions.sql import exprs, literal
from creelhouse.operators.lookup import lookup
from creelhouse.storage.scratch import ScratchSpace

# Squared distances are quantised to this step before comparison. It is well above the
# floating-point error caused by summation order.
_STEP = literal(1e-13)


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``members`` has one row per item, with its ``cluster`` and ``distance`` to the centroid.
    ``centres`` has ``cluster``, ``feature`` and ``value``: the mean of the cluster's members.
    """

    members: DataFrame
    centres: DataFrame


@dataclass(frozen=True)
class _Centres:
    """Centroid coordinates (a ``centre`` array per feature), cluster sizes and squared norms."""

    table: DataFrame
    sizes: list[int]
    norms: list[float]


def k_means(
    points: DataFrame,
    num_clusters: int,
    scratch: ScratchSpace,
    tolerance: float = 0.015,
) -> Clustering:
    """Run Lloyd's algorithm from the initial ``cluster`` (1..num_clusters) of ``points``.

    Converges when the fraction of items closer to another centroid is at most ``tolerance``.
    An empty cluster is reseeded with the item farthest from its centroid. If there are too few
    distinct vectors to reseed, the remaining clusters are renumbered consecutively from 1. Extra
    columns of ``points`` are treated as item attributes and preserved in ``members``.
    """
    item_cols = [
        name for name in points.columns if name not in ("feature", "value", "cluster")
    ]
    first_row_flag = (
        "row_number() OVER (PARTITION BY item ORDER BY feature) = 1 AS leads"
    )
    points = scratch.save(points.selectExpr("*", first_row_flag))
    while True:
        centres = _compute_centres(points, num_clusters, scratch)
        scored, metrics = _assign_nearest_clusters(points, centres, scratch)
        empty_ids = [
            cluster_id for cluster_id, size in enumerate(centres.sizes, 1) if not size
        ]
        farthest = metrics["farthest"]
        can_reseed = bool(empty_ids and farthest and farthest.steps > 0)
        # With too few distinct vectors, identical vectors must end up in the same cluster.
        max_reassignments = (
            0 if empty_ids and not can_reseed else tolerance * sum(centres.sizes)
        )
        if metrics["unsettled"] > max_reassignments:
            cluster_expr = "nearest"
        elif can_reseed:
            cluster_expr = f"IF(vector = {farthest.vector}L, {empty_ids[0]}, cluster)"
        else:
            break
        points = scored.selectExpr(
            *item_cols, "feature", "value", f"{cluster_expr} AS cluster", "leads"
        )

    renumber_expr = " - ".join(
        ["cluster", *(f"int(cluster > {cluster_id})" for cluster_id in empty_ids)]
    )
    members = scored.where("leads").selectExpr(
        *item_cols,
        f"{renumber_expr} AS cluster",
        "sqrt(greatest(squared, 0)) AS distance",
    )
    coordinates = (
        centres.table.selectExpr("feature", "posexplode(centre) AS (index, value)")
        .where("value != 0")
        .selectExpr("index + 1 AS cluster", "feature", "value")
        .selectExpr(f"{renumber_expr} AS cluster", "feature", "value")
    )
    return Clustering(members, coordinates)


def _compute_centres(
    points: DataFrame, num_clusters: int, scratch: ScratchSpace
) -> _Centres:
    cluster_ids = range(1, num_clusters + 1)
    sums, metrics = scratch.save_measuring(
        points.groupBy("feature").agg(
            *exprs(
                *(f"sum(IF(cluster = {n}, value, 0)) AS sum_{n}" for n in cluster_ids)
            ),
            *exprs(
                *(
                    f"count_if(cluster = {n} AND leads) AS items_{n}"
                    for n in cluster_ids
                )
            ),
        ),
        **{f"size_{n}": f"coalesce(sum(items_{n}), 0)" for n in cluster_ids},
        **{f"squares_{n}": f"coalesce(sum(sum_{n} * sum_{n}), 0)" for n in cluster_ids},
    )
    divisors = {n: metrics[f"size_{n}"] or 1 for n in cluster_ids}
    means = ", ".join(f"sum_{n} / {divisors[n]}" for n in cluster_ids)
    return _Centres(
        sums.selectExpr("feature", f"array({means}) AS centre"),
        [metrics[f"size_{n}"] for n in cluster_ids],
        [metrics[f"squares_{n}"] / divisors[n] ** 2 for n in cluster_ids],
    )


def _assign_nearest_clusters(
    points: DataFrame, centres: _Centres, scratch: ScratchSpace
) -> tuple[DataFrame, dict[str, Any]]:
    """Add the ``nearest`` cluster, ``squared`` distance to the current one, and ``vector`` hash.

    |x - c|² is |c|² plus the sum of x(x - 2c) over the features present in the item.
    """
    item_window = "OVER (PARTITION BY item)"
    distance_exprs = [
        (
            f"{literal(norm)} + sum(value * (value - 2 * centre[{index}])) {item_window}"
            if centres.sizes[index]
            else "double('inf')"
        )
        for index, norm in enumerate(centres.norms)
    ]
    quantised_exprs = (
        f"rint(distances[{index}] / {_STEP})" for index in range(len(distance_exprs))
    )
    scored = (
        lookup(points, centres.table, "feature")
        .selectExpr(
            *points.columns,
            f"array({', '.join(distance_exprs)}) AS distances",
            f"bit_xor(xxhash64(feature, float(value))) {item_window} AS vector",
        )
        .selectExpr("*", f"array({', '.join(quantised_exprs)}) AS steps")
        .selectExpr(
            "* EXCEPT (distances, steps)",
            "distances[cluster - 1] AS squared",
            "int(array_position(steps, array_min(steps))) AS nearest",
        )
    )
    return scratch.save_measuring(
        scored,
        unsettled="count_if(leads AND nearest != cluster)",
        farthest=f"max(struct(rint(squared / {_STEP}) AS steps, vector))",
    )
