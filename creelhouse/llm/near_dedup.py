"""Near-duplicate detection using BagMinHash LSH candidates and exact weighted Jaccard verification.

Document pairs are never enumerated, as an LSH bucket may hold a large part of the corpus. Instead:

1. Identical shingle bags are deduplicated, and the remaining ones are hashed into band buckets.
2. Each candidate is assigned a ``home``, the smallest document id it shares a bucket with.
   Candidates with the same home are split into blocks of bounded weight, and each block is verified
   in one task together with its home document. This resolves a cluster of near duplicates of any
   size in linear work.
3. Where a bucket still spans two blocks and two clusters, those parts of the blocks are verified
   against each other. Hot buckets caused by a common passage are first pruned of documents that
   have too much unique text to match any other cluster.

Every candidate pair is therefore compared, already connected, or provably below the threshold.
Tasks emit only the edges that merge separate components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.functions.sql import exprs
from creelhouse.llm.arrays import (
    distinct,
    lengths_to_offsets,
    concat_ranges,
    union_sets,
)
from creelhouse.llm.bag_minhash import (
    ShingleBags,
    compute_band_keys,
    compute_signatures,
)
from creelhouse.llm.batches import (
    bind_settings,
    to_list_array,
    split_batches,
    to_string_list,
)
from creelhouse.llm.frames import join_texts, select_texts_with_id
from creelhouse.operators.components import connected_components
from creelhouse.operators.lookup import lookup
from creelhouse.operators.salting import salted_lookup
from creelhouse.storage.scratch import ScratchSpace

# Fixed per-document overhead added to the shingle count when computing block weight.
DOCUMENT_WEIGHT = 100
# Above this many blocks and clusters in a bucket, counting shingles is cheaper than pairing blocks.
CROWD_SIZE = 64


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair at the threshold t is missed with probability ``(1 - t ** band_size) ** bands``, which
    is 3 in a million by default. ``block_weight`` limits the number of shingles verified per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    block_weight: int = 200_000


def find_near_duplicates(
    documents: DataFrame, similarity: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``group_size`` and ``kept``.

    Two texts match if the weighted Jaccard similarity of their lowercased word shingles reaches the
    threshold. Each cluster is a connected component, identified by its smallest id, which is kept.
    A text shorter than a shingle matches only texts with the same words, and null and blank texts
    form one cluster. Rows with the same id share a cluster and are each counted and returned. Rows
    with a null id are dropped, and other columns are ignored.
    """
    spark = documents.sparkSession
    with ScratchSpace(spark, "near-duplicates") as scratch:
        signatures_df = scratch.save(
            select_texts_with_id(documents).mapInArrow(
                partial(_compute_batch_signatures, similarity=similarity),
                "doc_id BIGINT, bag BINARY, weight BIGINT, buckets ARRAY<BIGINT>",
            )
        )
        first_ids_df = scratch.save(
            signatures_df.groupBy("bag").agg(F.min("doc_id").alias("first_id"))
        )
        exact_matches_df = salted_lookup(
            signatures_df.select("doc_id", "bag"), first_ids_df, "bag", signatures_df
        )
        deduplicated_df = signatures_df.join(
            first_ids_df.toDF("bag", "doc_id"), ["bag", "doc_id"], "left_semi"
        )
        edges_df = _find_verified_edges(deduplicated_df, documents, similarity, scratch)

        components_df = connected_components(
            edges_df.union(exact_matches_df.select("doc_id", "first_id"))
        )
        rows = scratch.save(
            _with_component_label(signatures_df.select("doc_id"), components_df)
        )
        clusters_df = scratch.save(
            rows.groupBy("label")
            .agg(*exprs("min(doc_id) AS class_id", "count(*) AS group_size"))
            .where("group_size > 1")
        )
        result_df = salted_lookup(rows, clusters_df, "label", rows).selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(class_id, doc_id) = doc_id AS kept",
        )
        return ScratchSpace(spark, "near-duplicate-classes").save(result_df)


def _find_verified_edges(
    signatures_df: DataFrame,
    documents: DataFrame,
    similarity: NearDedupConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges that yield the same connected components as all matching LSH candidate pairs."""

    def verify_tiles(tiles_df: DataFrame) -> DataFrame:
        texts_df = join_texts(scratch.save(tiles_df.distinct()), documents)
        verify_fn = bind_settings(_verify_tile, similarity)
        return texts_df.groupBy("tile").applyInArrow(
            verify_fn, "node BIGINT, component BIGINT"
        )

    members = _find_candidate_buckets(signatures_df, scratch)
    blocks_df = _assign_blocks(members, signatures_df, similarity.block_weight, scratch)
    block_tiles_df = blocks_df.selectExpr(
        "block AS tile", "explode(array(doc_id, home)) AS doc_id"
    )
    components_df = connected_components(
        verify_tiles(block_tiles_df.withColumn("label", F.col("doc_id")))
    )

    labelled_df = _with_component_label(
        blocks_df.select("doc_id", "block"), components_df
    )
    members = scratch.save(
        members.select("bucket", "doc_id").join(labelled_df, "doc_id")
    )
    candidates_df = _prune_hot_buckets(members, documents, similarity, scratch)
    return components_df.union(verify_tiles(_open_tiles(candidates_df, scratch)))


def _with_component_label(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``label`` column with the component of ``doc_id``, or the id itself if it has no edges."""
    joined_df = lookup(rows, components_df.toDF("doc_id", "label"), "doc_id")
    return joined_df.withColumn("label", F.coalesce("label", "doc_id"))


def _find_candidate_buckets(
    signatures_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket's ``smallest`` id for multi-document buckets."""
    entries_df = scratch.save(
        signatures_df.selectExpr("doc_id", "explode(buckets) AS bucket")
    )
    shared_buckets_df = scratch.save(
        entries_df.groupBy("bucket")
        .agg(*exprs("min(doc_id) AS smallest", "max(doc_id) AS largest"))
        .where("smallest < largest")
        .drop("largest")
    )
    return scratch.save(entries_df.join(shared_buckets_df, "bucket"))


def _assign_blocks(
    members: DataFrame,
    signatures_df: DataFrame,
    block_weight: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each candidate a ``home`` document and a ``block``."""
    homes_df = scratch.save(
        members.groupBy("doc_id")
        .agg(F.min("smallest").alias("home"))
        .join(signatures_df.select("doc_id", "weight"), "doc_id")
    )
    num_blocks_expr = f"ceil(sum(weight + {DOCUMENT_WEIGHT}) / {block_weight}) AS parts"
    oversized_df = scratch.save(
        homes_df.groupBy("home").agg(F.expr(num_blocks_expr)).where("parts > 1")
    )
    block_expr = "xxhash64(home, pmod(xxhash64(doc_id), coalesce(parts, 1))) AS block"
    return scratch.save(
        salted_lookup(homes_df, oversized_df, "home", homes_df).selectExpr(
            "doc_id", "home", block_expr
        )
    )


def _prune_hot_buckets(
    members: DataFrame,
    documents: DataFrame,
    similarity: NearDedupConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Drop ``members`` of hot buckets that provably cannot match another cluster in the bucket.

    A shingle is ``private`` if it occurs in only one cluster across the hot buckets, so it adds to
    the union but never to the intersection. A document's Jaccard similarity is therefore at most
    its common shingles divided by all its shingles plus the minimum a match must add: the larger of
    the bucket's lowest private count and its shortest text's shingles beyond that intersection.
    """
    cardinality = F.least(
        *(F.approx_count_distinct(name, 0.2) for name in ("block", "label"))
    )
    hot_buckets_df, metrics = scratch.save_measuring(
        members.groupBy("bucket")
        .agg(cardinality.alias("spread"))
        .where(F.col("spread") > CROWD_SIZE),
        buckets="count(*)",
    )
    if not metrics["buckets"]:
        return members
    hot_members_df = scratch.save(members.join(hot_buckets_df, "bucket", "left_semi"))
    texts_df = join_texts(
        hot_members_df.select("doc_id", "label").distinct(), documents
    ).distinct()
    shingles_df = scratch.save(
        texts_df.withColumn("version", F.xxhash64("text")).mapInArrow(
            partial(_explode_shingles, width=similarity.shingle_words),
            "doc_id BIGINT, label BIGINT, version BIGINT, shingle BIGINT",
        )
    )
    shingle_flags_df = shingles_df.groupBy("shingle").agg(
        F.expr("min(label) < max(label) AS common")
    )
    shingle_counts_df = (
        lookup(shingles_df, shingle_flags_df.where("common"), "shingle")
        .groupBy("doc_id", "version")
        .agg(*exprs("count(common) AS common", "count(*) - count(common) AS private"))
    )
    member_stats_df = scratch.save(hot_members_df.join(shingle_counts_df, "doc_id"))
    bucket_stats_df = member_stats_df.groupBy("bucket").agg(
        *exprs("min(private) AS fewest", "min(common + private) AS shortest")
    )
    upper_bound = F.expr(
        "common / (common + private + greatest(fewest, shortest - common))"
    )
    candidates_df = lookup(member_stats_df, bucket_stats_df, "bucket").where(
        upper_bound >= similarity.threshold
    )
    other_members_df = members.join(hot_buckets_df, "bucket", "left_anti")
    return scratch.save(
        other_members_df.unionByName(candidates_df.select(members.columns))
    )


def _open_tiles(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign each document to one ``tile`` per other block in which it has an unresolved candidate.

    A cell is the intersection of a block and a bucket. Cells containing only the bucket's dominant
    cluster are never paired with each other, which avoids a quadratic join on large resolved
    clusters. Near duplicates collide in most bands, but a document is added to each tile only once.
    """
    single_label_expr = "if(min(label) = max(label), min(label), NULL) AS sole"
    cells_df = scratch.save(
        members.groupBy("bucket", "block").agg(F.expr(single_label_expr))
    )
    dominant_labels_df = scratch.save(
        cells_df.groupBy("bucket", "sole")
        .count()
        .groupBy("bucket")
        .agg(
            *exprs(
                "max(struct(sole IS NOT NULL, count, sole)).sole AS main",
                "sum(count) AS n",
            )
        )
        .where("n > 1")
    )
    unresolved_cells_df = cells_df.join(dominant_labels_df, "bucket").where(
        "sole IS NULL OR sole != main"
    )
    block_tiles_df = (
        unresolved_cells_df.join(
            cells_df.toDF("bucket", "other", "other_sole"), "bucket"
        )
        .where("block != other AND (sole = other_sole) IS NOT TRUE")
        .selectExpr(
            "bucket",
            "xxhash64(least(block, other), greatest(block, other)) AS tile",
            "explode(array(block, other)) AS side",
        )
        .toDF("bucket", "tile", "block")
        .groupBy("block", "tile")
        .agg(F.collect_set("bucket").alias("unsettled"))
    )
    candidates_df = (
        members.join(unresolved_cells_df, "bucket", "left_semi")
        .groupBy("block", "doc_id", "label")
        .agg(F.collect_set("bucket").alias("buckets"))
    )
    assignments_df = candidates_df.join(block_tiles_df, "block").where(
        "arrays_overlap(buckets, unsettled)"
    )
    return assignments_df.select("tile", "doc_id", "label")


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], similarity: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags = ShingleBags(to_string_list(batch["text"]), similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.bands * similarity.band_size)
        band_keys = compute_band_keys(signatures, similarity.bands)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bag": [
                    hashlib.blake2b(bag, digest_size=16).digest() for bag in bags.each()
                ],
                "weight": bags.sizes,
                "buckets": to_list_array(
                    band_keys.ravel(), np.full(len(band_keys), similarity.bands)
                ),
            }
        )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags = ShingleBags(to_string_list(batch["text"]), width)
        rows = batch.drop_columns("text").take(bags.owners)
        yield rows.append_column("shingle", pa.array(bags.numbered().view(np.int64)))


def _verify_tile(similarity: NearDedupConfig, tile: pa.Table) -> pa.Table:
    """Return a minimal set of edges between labels that connects a tile's similar documents."""
    bags = ShingleBags(to_string_list(tile["text"]), similarity.shingle_words)
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))

    # A shingle that occurs in only one document cannot contribute to any overlap.
    unique_indices, shingle_ids = distinct(bags.numbered())
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    shared_counts = np.bincount(bags.owners[is_shared], minlength=len(tile))
    offsets = lengths_to_offsets(shared_counts)
    shingle_mask = np.zeros(len(unique_indices), bool)

    def meets_threshold(
        overlaps: np.ndarray, doc: int, others: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps / (bags.sizes[doc] + bags.sizes[others] - overlaps)
            >= similarity.threshold
        )

    candidates = np.flatnonzero(shared_counts / bags.sizes >= similarity.threshold)
    for next_index, doc in enumerate(candidates[:-1], 1):
        others = candidates[next_index:]
        others = others[roots[label_indices[others]] != roots[label_indices[doc]]]
        others = others[
            meets_threshold(
                np.minimum(shared_counts[others], shared_counts[doc]), doc, others
            )
        ]
        if not len(others):
            continue
        doc_shingles = shingle_ids[offsets[doc] : offsets[doc + 1]]
        shingle_mask[doc_shingles] = True
        hits = shingle_mask[
            shingle_ids[concat_ranges(offsets[others], shared_counts[others])]
        ]
        shingle_mask[doc_shingles] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(shared_counts[others])[:-1], dtype=np.int64
        )
        matches = label_indices[others[meets_threshold(overlaps, doc, others)]]
        union_sets(roots, np.full_like(matches, label_indices[doc]), matches)
    is_merged = roots != np.arange(len(labels))
    return pa.table({"node": labels[is_merged], "component": labels[roots[is_merged]]})
