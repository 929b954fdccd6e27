"""Find near-duplicate embeddings with the epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors have cosine similarity >= t if and only if they are within epsilon = sqrt(2 - 2t).
Vectors are sorted by their cell in a grid of that width on the leading principal axes, then
recursively self-joined: a pair of intervals is pruned if their bounding boxes are more than epsilon
apart, and split otherwise. Projection never increases a distance, so no match is lost.

Spark runs the recursion level by level down to block pairs; each task continues it within a tile of
block pairs. Tasks return degrees and a spanning forest rather than the full edge list. Pruning
depends on the data: if vectors are spread evenly over many dimensions, every block pair must be
compared. Each block is then replicated to a whole row of tiles, so tiles are as large as memory
allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.functions.sql import exprs, literal
from creelhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    union_sets,
)
from creelhouse.llm.batches import bind_settings, to_list_array, pack_arrays, unpack
from creelhouse.llm.frames import find_connected_components, with_position
from creelhouse.operators.lookup import lookup
from creelhouse.operators.salting import salted_lookup
from creelhouse.storage.scratch import ScratchSpace

# PCA uses at most this many leading vector components, which bounds the covariance matrix size.
ANALYSED_COMPONENTS = 1024
# Number of child intervals per interval at each recursion level run by Spark.
FAN_OUT = 8
# Target number of tiles per core, which caps the tile size.
TILES_PER_CORE = 2
_VECTORS_PER_LEAF = 512
_MIN_WIDTH = 32
# Allows for rounding error in double-precision sums.
_TOLERANCE = 1e-9
_BLOCK_SCHEMA = (
    "width INT, block BIGINT, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>, body BINARY"
)


@dataclass(frozen=True)
class GridJoinConfig:
    """Configuration for the epsilon grid order join.

    ``threshold`` is the minimum cosine similarity for a match. The other fields affect performance,
    not the result. Each side of a task's join holds at most ``tile_values`` vector components,
    regardless of dimensionality, but always at least one vector.
    """

    threshold: float = 0.9
    axes: int = 8
    block_vectors: int = 4096
    tile_values: int = 1 << 22

    @property
    def epsilon(self) -> float:
        return math.sqrt(max(2 - 2 * self.threshold, 0) + _TOLERANCE)


def find_similar_vectors(
    embeddings: DataFrame, join: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` counts the other rows whose ``embedding`` has a double-precision cosine similarity
    at or above the threshold. Each connected component is identified by its smallest id, which is
    kept. Vectors that are null, empty or zero, or contain a null or non-finite value, never match;
    neither do vectors of different lengths. Duplicate rows match each other, and rows with the same
    id belong to the same component. Rows with a null id are dropped, and other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    ).where("vec_id IS NOT NULL")
    max_abs_expr = "greatest(array_max(vector), -array_min(vector))"
    is_valid_expr = f"array_compact(vector) = vector AND {max_abs_expr} > 0 AND {max_abs_expr} < double('inf')"
    digest_expr = (
        f"if({is_valid_expr}, unhex(sha2(string(vector), 256)), NULL) AS digest"
    )
    with ScratchSpace(spark, "grid-join") as scratch:
        rows = scratch.save(rows.selectExpr("*", digest_expr))
        points, metrics = scratch.save_measuring(
            rows.where("digest IS NOT NULL")
            .groupBy("digest", "vector")
            .agg(*exprs("min(vec_id) AS point", "count(*) AS copies")),
            width="coalesce(max(size(vector)), 1)",
        )
        axes = _compute_principal_axes(
            points, min(metrics["width"], ANALYSED_COMPONENTS), join.axes
        )
        sorted_points = _with_grid_position(points, axes, join, scratch)
        tile_results = scratch.save(_self_join(sorted_points, join, scratch))

        degrees = tile_results.groupBy("position").agg(F.sum("links").alias("links"))
        match_counts = scratch.save(
            lookup(
                sorted_points.drop("vector", "coordinates"), degrees, "position"
            ).selectExpr(
                "digest", "point", "coalesce(links, 0) + copies - 1 AS n_links"
            )
        )
        rows_with_counts = scratch.save(
            salted_lookup(rows.drop("vector"), match_counts, "digest", rows)
        )
        edges = tile_results.select("point", "root").union(
            rows_with_counts.select("vec_id", "point")
        )
        components = find_connected_components(edges, scratch).toDF(
            "vec_id", "smallest"
        )
        result = lookup(rows_with_counts, components, "vec_id").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
            "coalesce(smallest, vec_id) = vec_id AS kept",
        )
        return ScratchSpace(spark, "similar-vectors").save(result)


def _get_leading_components(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return the first ``width`` components of each L2-normalised vector, padded with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    row_idx = lengths_to_parent_indices(lengths)
    col_idx = concat_ranges(0, lengths)
    values = values / np.maximum.reduceat(np.abs(values), starts)[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_idx]
    matrix = np.zeros((len(vectors), width))
    is_leading = col_idx < width
    matrix[row_idx[is_leading], col_idx[is_leading]] = values[is_leading]
    return matrix


def _compute_principal_axes(points: DataFrame, width: int, num_axes: int) -> np.ndarray:
    """Return the top ``num_axes`` principal axes of all points as matrix columns."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            matrix = np.insert(
                _get_leading_components(batch["vector"], width), 0, 1, axis=1
            )
            sums += matrix.T @ matrix
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    moments = (
        points.select("vector")
        .mapInArrow(compute_moments, "cell BIGINT, total DOUBLE")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    sums = np.zeros((width + 1, width + 1))
    sums.flat[moments["cell"].to_numpy()] = moments["total"].to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter)[1][:, ::-1][:, :num_axes]


def _with_grid_position(
    points: DataFrame, axes: np.ndarray, join: GridJoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Add each point's ``coordinates`` projected onto ``axes`` and its grid order ``position``."""

    def project(vectors: pa.Array) -> pa.Array:
        coordinates = _get_leading_components(vectors, len(axes)) @ axes
        return to_list_array(coordinates.ravel(), np.full(len(vectors), axes.shape[1]))

    coordinates = F.arrow_udf(project, "ARRAY<DOUBLE>")("vector")
    cell = F.expr(f"transform(coordinates, x -> floor(x / {literal(join.epsilon)}))")
    projected = scratch.save(
        points.withColumn("coordinates", coordinates).withColumn("cell", cell)
    )
    sort_cols = F.size("vector"), "cell", "coordinates", "digest"
    return with_position(projected, scratch, *sort_cols).drop("cell")


def _self_join(
    sorted_points: DataFrame, join: GridJoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each matched point's degree (``links``) and union-find ``root`` within each tile."""
    # For low-dimensional vectors, coordinates and metadata use more memory than the vector itself.
    tile_vectors_expr = (
        f"greatest({join.tile_values} DIV greatest(width, {_MIN_WIDTH}), 1)"
    )
    block_vectors_expr = f"least({join.block_vectors}, {tile_vectors_expr})"
    blocks, metrics = scratch.save_measuring(
        sorted_points.withColumn("width", F.size("vector"))
        .withColumn("block", F.expr(f"position DIV {block_vectors_expr}"))
        .drop("digest")
        .groupBy("width", "block")
        .applyInArrow(_pack_block, _BLOCK_SCHEMA),
        last="coalesce(max(block), 0)",
        axes="coalesce(max(size(low)), 1)",
    )
    pairs = find_candidate_block_pairs(
        blocks.drop("body"), metrics["last"], metrics["axes"], join.epsilon
    )
    num_cores = sorted_points.sparkSession.sparkContext.defaultParallelism
    max_tile_side = math.ceil(
        (metrics["last"] + 1) / math.sqrt(2 * TILES_PER_CORE * num_cores)
    )
    tile_side_expr = (
        f"least({max_tile_side}, {tile_vectors_expr} DIV {block_vectors_expr})"
    )
    tile_index_exprs = (
        f"one DIV {tile_side_expr} AS tile_row",
        f"other DIV {tile_side_expr} AS tile_column",
    )
    pairs = scratch.save(pairs.selectExpr("*", *tile_index_exprs))
    tile_keys = ["width", "tile_row", "tile_column"]
    tile_blocks = (
        pairs.selectExpr(*tile_keys, "stack(2, one, other, other, NULL)")
        .toDF(*tile_keys, "block", "partner")
        .groupBy(*tile_keys, "block")
        .agg(F.collect_list("partner").alias("partners"))
    )
    return (
        tile_blocks.join(blocks.select("width", "block", "body"), ["width", "block"])
        .groupBy(*tile_keys)
        .applyInArrow(
            bind_settings(_join_tile, join),
            "position BIGINT, point BIGINT, links BIGINT, root BIGINT",
        )
    )


def find_candidate_block_pairs(
    bounding_boxes: DataFrame, max_block_id: int, num_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``one`` <= ``other``) per width left after bounding-box pruning."""
    low_expr, high_expr = (
        "array("
        + ", ".join(f"{agg_func}({bound}[{axis}])" for axis in range(num_axes))
        + f") AS {bound}"
        for agg_func, bound in (("min", "low"), ("max", "high"))
    )
    squared_distance_expr = " + ".join(
        f"pow(greatest(0, low[{axis}] - other_high[{axis}], other_low[{axis}] - high[{axis}]), 2)"
        for axis in range(num_axes)
    )
    span = 1
    while span <= max_block_id:
        span *= FAN_OUT
    pairs = bounding_boxes.selectExpr("width", "0L AS one", "0L AS other").distinct()
    while span := span // FAN_OUT:
        by_interval = bounding_boxes.groupBy(
            *exprs("width", f"block DIV {span} AS one")
        )
        intervals = by_interval.agg(*exprs(low_expr, high_expr))
        for side in ("one", "other"):
            children_expr = (
                f"explode(sequence({side} * {FAN_OUT}, ({side} + 1) * {FAN_OUT} - 1))"
            )
            pairs = pairs.withColumn(side, F.expr(children_expr))
        pairs = (
            pairs.where("one <= other")
            .join(intervals, ["width", "one"])
            .join(
                intervals.toDF("width", "other", "other_low", "other_high"),
                ["width", "other"],
            )
            .where(f"{squared_distance_expr} <= {literal(epsilon**2)}")
            .select("width", "one", "other")
        )
    return pairs


def _pack_block(points: pa.Table) -> pa.Table:
    points = points.sort_by("position").combine_chunks()
    vectors, coordinates = (
        points[name].chunk(0).flatten().to_numpy() for name in ("vector", "coordinates")
    )
    metadata = (points[name].to_numpy() for name in ("position", "point", "copies"))
    coordinate_matrix = coordinates.reshape(len(points), -1)
    return pa.table(
        {
            "width": points["width"][:1],
            "block": points["block"][:1],
            "low": [coordinate_matrix.min(0)],
            "high": [coordinate_matrix.max(0)],
            "body": [
                pack_arrays(*metadata, _downcast_if_lossless(vectors), coordinates)
            ],
        }
    )


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast ``values`` to float32 if the cast is lossless, as it is for most embeddings."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values


def _join_tile(join: GridJoinConfig, blocks: pa.Table) -> pa.Table:
    columns = list(zip(*map(unpack, blocks["body"].to_pylist())))
    positions, points, copies, vectors, coordinates = map(np.concatenate, columns)
    offsets = lengths_to_offsets(
        np.array([len(block) for block in columns[0]])
    ).tolist()
    intervals = dict(zip(blocks["block"].to_pylist(), map(slice, offsets, offsets[1:])))
    shape = len(points), -1
    sorted_vectors = _SortedVectors(
        vectors.reshape(shape), coordinates.reshape(shape), join
    )

    degrees = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    for interval, candidate_blocks in zip(
        intervals.values(), blocks["partners"].to_pylist()
    ):
        for candidate_block in candidate_blocks:
            for left_idx, right_idx in sorted_vectors.links(
                interval, intervals[candidate_block]
            ):
                np.add.at(degrees, left_idx, copies[right_idx])
                np.add.at(degrees, right_idx, copies[left_idx])
                union_sets(roots, left_idx, right_idx)
    result = {
        "position": positions,
        "point": points,
        "links": degrees,
        "root": points[roots],
    }
    return pa.table(result).filter(degrees > 0)


class _SortedVectors:
    """Vectors sorted in grid order, supporting similarity joins between intervals."""

    def __init__(
        self, vectors: np.ndarray, coordinates: np.ndarray, join: GridJoinConfig
    ) -> None:
        # Scaling by a power of two is exact and prevents overflow when squaring.
        exponents = np.frexp(np.abs(vectors).max(1, keepdims=True))[1]
        self._vectors = np.ldexp(vectors.astype(np.float64, copy=False), -exponents)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._units = (self._vectors / self._norms[:, None]).astype(np.float32)
        # Twice the worst-case float32 rounding error in the dot product of two unit vectors.
        self._margin = (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self._coordinates, self._join = coordinates, join
        self._boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def links(
        self, left: slice, right: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each match between two intervals once. The intervals must be equal or disjoint."""
        (left_low, left_high), (right_low, right_high) = self._box(left), self._box(
            right
        )
        gaps = np.maximum(left_low - right_high, right_low - left_high)
        if np.linalg.norm(np.maximum(gaps, 0)) > self._join.epsilon:
            return
        if left.stop - left.start < right.stop - right.start:
            left, right = right, left
        if left.stop - left.start <= _VECTORS_PER_LEAF:
            yield from self._compare(left, right)
            return
        middle = (left.start + left.stop) // 2
        first = slice(left.start, middle)
        second = slice(middle, left.stop)
        if left == right:
            child_pairs = [(first, first), (first, second), (second, second)]
        else:
            child_pairs = [(first, right), (second, right)]
        for pair in child_pairs:
            yield from self.links(*pair)

    def _box(self, interval: slice) -> tuple[np.ndarray, np.ndarray]:
        key = interval.start, interval.stop
        if key not in self._boxes:
            coordinates = self._coordinates[interval]
            self._boxes[key] = coordinates.min(0), coordinates.max(0)
        return self._boxes[key]

    def _compare(
        self, left: slice, right: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        threshold = self._join.threshold
        similarities = (self._units[left] @ self._units[right].T).ravel()
        candidates = np.flatnonzero(similarities >= threshold - self._margin)
        if not len(candidates):
            return
        left_idx, right_idx = np.divmod(candidates, right.stop - right.start)
        left_idx = left_idx + left.start
        right_idx = right_idx + right.start
        is_match = (
            left_idx < right_idx if left == right else np.ones(len(candidates), bool)
        )
        # Recheck each borderline pair in double precision, so results do not depend on blocking.
        borderline = np.flatnonzero(
            is_match & (similarities[candidates] < threshold + self._margin)
        )
        dot_products = (
            self._vectors[left_idx[borderline]] * self._vectors[right_idx[borderline]]
        ).sum(1)
        norms = self._norms[left_idx[borderline]] * self._norms[right_idx[borderline]]
        is_match[borderline] = dot_products / norms >= threshold
        yield left_idx[is_match], right_idx[is_match]
