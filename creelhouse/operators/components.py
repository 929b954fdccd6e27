"""Connected components by iterative graph contraction.

In each pass, every task contracts the nodes connected within its partition into a local root. A
node that appears in several partitions connects their roots, and those edges form the smaller graph
for the next pass. Roots are chosen by a hash reseeded on each pass, so a path shrinks by a steady
factor regardless of node IDs, and the number of passes is logarithmic in its length. See Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creelhouse.functions.sql import exprs
from creelhouse.operators.lookup import lookup
from creelhouse.storage.scratch import ScratchSpace

EDGES_PER_TASK = 250_000
# Partition even small graphs, so the final single task only ever receives a contracted graph.
FIRST_PASS_TASKS = 4


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, a root node's ID.

    Self-loops and edges with a null endpoint are ignored. Only the result remains in the shared
    directory; intermediate tables are deleted.
    """
    spark = edges.sparkSession
    with ScratchSpace(spark, "contraction") as scratch:
        components = _contract_graph(
            edges.toDF("one", "other"), links_per_task, scratch
        )
        return ScratchSpace(spark, "components").save(components)


def _contract_graph(
    edges: DataFrame, links_per_task: int, scratch: ScratchSpace
) -> DataFrame:
    mappings: list[DataFrame] = []
    while True:
        edges, metrics = scratch.save_measuring(
            _orient_edges(edges, len(mappings)), links="count(*)"
        )
        min_tasks = 1 if mappings else FIRST_PASS_TASKS
        num_tasks = max(math.ceil(metrics["links"] / links_per_task), min_tasks)
        if num_tasks == 1:
            break
        # Range partitioning co-locates a typical node's edges but splits a high-degree node's.
        roots = scratch.save(
            _find_local_roots(edges.repartitionByRange(num_tasks, "one", "other"))
        )
        min_roots = roots.groupBy("node").agg(
            *exprs("min(struct(rank, root)).root AS component")
        )
        mappings.append(scratch.save(min_roots))
        edges = lookup(roots, mappings[-1], "node").selectExpr(
            "root AS one", "component AS other"
        )

    components = _find_local_roots(edges.coalesce(1)).selectExpr(
        "node", "root AS component"
    )
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, scratch.save(components).toDF("component", "final"), "component"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _orient_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return distinct edges, directed from the endpoint with the higher hash rank to the lower."""
    endpoints = ", ".join(
        f"struct(xxhash64({column}, {seed}) AS rank, {column} AS node)"
        for column in ("one", "other")
    )
    return (
        edges.where("one != other")
        .selectExpr(f"greatest({endpoints}) AS high", f"least({endpoints}) AS low")
        .selectExpr("high.node AS one", "low.node AS other", "low.rank AS other_rank")
        .distinct()
    )


def _find_local_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the lowest-ranked ``root`` reachable in its partition, and that rank."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_list = list(batches)
        if not batch_list:
            return
        table = pa.Table.from_batches(batch_list).sort_by("other_rank")
        # Nodes are indexed by first appearance: lower-ranked endpoints first, in rank order.
        nodes = pa.concat_arrays(
            table["other"].chunks + table["one"].chunks
        ).dictionary_encode()
        low, high = np.split(nodes.indices.to_numpy(), 2)
        parent = np.arange(len(nodes.dictionary))
        while (parent[low] != parent[high]).any():
            pairs = parent[low], parent[high]
            np.minimum.at(parent, np.maximum(*pairs), np.minimum(*pairs))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        rank = np.zeros(len(parent), np.int64)
        rank[low] = table["other_rank"].to_numpy()
        yield pa.record_batch(
            {
                "node": nodes.dictionary,
                "root": nodes.dictionary.take(parent),
                "rank": rank[parent],
            }
        )

    node_type = dict(edges.dtypes)["one"]
    return edges.mapInArrow(
        union_find, f"node {node_type}, root {node_type}, rank BIGINT"
    )
