import math

import numpy as np
import pytest

from creelhouse.llm.grid_join import (
    GridJoinConfig,
    find_candidate_block_pairs,
    find_similar_vectors,
)
from creelhouse.llm.queries import similar_embeddings
from tests.llm.corpora import (
    reference_components,
    read_stored_rows,
    with_clashing_columns,
)


def brute_force_similarity_join(ids, vectors, threshold=0.9):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    components = reference_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return sorted(
        (i, n, components[i], components[i] == i) for i, n in zip(ids, adjacency.sum(1))
    )


def run_grid_join(spark, rows, **config_kwargs):
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    result_df = find_similar_vectors(
        with_clashing_columns(df), GridJoinConfig(**config_kwargs)
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    "width, threshold, block_vectors",
    [(3, 0.998, 16), (3, 0.998, 4096), (24, 0.9, 200)],
)
def test_grid_join_matches_brute_force(spark, width, threshold, block_vectors):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(700, width))
    neighbours = centres[rng.integers(0, 12, 500)] + 0.3 * rng.normal(size=(500, width))
    vectors = np.vstack([centres, neighbours, centres[[0] * 200], centres[:5] * 3])
    ids = rng.permutation(len(vectors)).tolist()
    rows = list(zip(ids, vectors.tolist()))
    actual = run_grid_join(
        spark, rows, threshold=threshold, block_vectors=block_vectors
    )
    assert actual == brute_force_similarity_join(ids, vectors, threshold)


def test_distant_blocks_are_never_paired(spark):
    bounding_boxes_df = spark.range(600).selectExpr(
        "2 AS width", "id AS block", "array(id + 0D) AS low", "array(id + 0.9D) AS high"
    )
    pairs = (
        find_candidate_block_pairs(bounding_boxes_df, 599, 1, epsilon=0.5)
        .select("one", "other")
        .collect()
    )
    expected = [
        (left, right)
        for left in range(600)
        for right in (left, left + 1)
        if right < 600
    ]
    assert sorted(map(tuple, pairs)) == expected


def test_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0]]
    invalid += [[value, 1.0] for value in (None, math.nan, math.inf, -math.inf)]
    rows = [
        *enumerate(invalid * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0] * 3),
    ]
    rows += [(30, [-1.0, 0.0]), (30, [-1.0, 0.0]), (None, [1.0, 1.0])]
    rows += [(40, [1.0] * 3000), (41, [2.0] * 3000)]
    unmatched = [(i, 0, i, True) for i in [*range(14), 22]]
    matched = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert run_grid_join(spark, rows) == sorted(
        unmatched + matched + [(30, 1, 30, True)] * 2
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000000001])]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert run_grid_join(spark, rows, threshold=0.8) == expected


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_cosines_within_float32_error_of_threshold(spark, precision):
    rng = np.random.default_rng(8)
    planes = np.linalg.qr(rng.normal(size=(150, 96, 2)))[0]
    angles = np.arccos(0.9 + rng.choice([-1, 1], 150) * 10 ** rng.uniform(-11, -6, 150))
    rotated = (
        planes[..., 0] * np.cos(angles)[:, None]
        + planes[..., 1] * np.sin(angles)[:, None]
    )
    vectors = np.vstack([planes[..., 0], rotated]).astype(precision).astype(np.float64)
    ids = list(range(300))
    actual = run_grid_join(spark, list(zip(ids, vectors.tolist())), tile_values=96 * 50)
    assert actual == brute_force_similarity_join(ids, vectors)
    assert 100 < sum(n_links for _, n_links, _, _ in actual) < 200


def test_empty_input(spark):
    assert run_grid_join(spark, []) == []


def test_sample_embeddings(spark, sample):
    ids, vectors = zip(*read_stored_rows(sample, "embeddings", "vec_id", "embedding"))
    actual = sorted(map(tuple, similar_embeddings(spark, sample).collect()))
    assert actual == brute_force_similarity_join(ids, np.array(vectors))
