import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from creelhouse.llm import near_dedup
from creelhouse.llm.bag_minhash import ShingleBags, compute_signatures
from creelhouse.llm.near_dedup import NearDedupConfig, find_near_duplicates
from creelhouse.llm.queries import near_duplicate_classes
from creelhouse.storage.scratch import ScratchSpace
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    count_shingles,
    reference_components,
    read_stored_rows,
    weighted_jaccard,
    words,
)


def brute_force_near_dedup(rows):
    rows = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    inverted_index = defaultdict(list)
    for row_index, (_, bag) in enumerate(rows):
        for shingle in bag:
            inverted_index[shingle].append(row_index)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (rows[left][0], rows[right][0])
        for left, right in candidate_pairs
        if weighted_jaccard(rows[left][1], rows[right][1]) >= 0.8
    ]
    clusters = reference_components([doc_id for doc_id, _ in rows], edges)
    sizes = Counter(clusters[doc_id] for doc_id, _ in rows)
    return sorted(
        (i, clusters[i], sizes[clusters[i]], clusters[i] == i) for i, _ in rows
    )


def collect_clusters(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "one, other",
    [
        ({"a": 1, "b": 1, "c": 1}, {"a": 1, "b": 1, "d": 1}),
        ({"a": 3}, {"a": 7}),
        ({"a": 1000, "b": 5}, {"a": 700, "b": 90, "c": 11}),
        ({"a": 5, "b": 6}, {"a": 6, "b": 5}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    texts = [
        " ".join(f"{word}{trial}" for word in Counter(weights).elements())
        for trial in range(200)
        for weights in (one, other)
    ]
    signatures = compute_signatures(ShingleBags(texts, 1), 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(1)
    jaccard = weighted_jaccard(Counter(one), Counter(other))
    assert estimates.mean() == pytest.approx(jaccard, abs=0.012)
    assert estimates.var() == pytest.approx(jaccard * (1 - jaccard) / 128, rel=0.35)


def test_signatures_are_independent_of_batching():
    rng = random.Random(1)
    texts = ["", "one", random_text(rng, 3000), "again " * 900, random_text(rng, 12)]
    unbatched = [compute_signatures(ShingleBags([text], 5), 160) for text in texts]
    assert (
        compute_signatures(ShingleBags(texts, 5), 160) == np.vstack(unbatched)
    ).all()
    assert np.isfinite(unbatched).all()


@pytest.mark.parametrize("block_weight", [200_000, 900])
def test_clusters_match_brute_force_with_hot_buckets(documents, block_weight):
    rng = random.Random(2)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    texts = [replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(150)]
    texts += [f"{random_text(rng, rng.randint(3, 30))} {passage}" for _ in range(80)]
    chain = [random_text(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts += chain + [random_text(rng, 50) for _ in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(rows), NearDedupConfig(block_weight=block_weight)
    )
    assert collect_clusters(result_df) == brute_force_near_dedup(rows)


def test_shared_passage_does_not_trigger_all_pairs_comparison(documents, monkeypatch):
    rng = random.Random(4)
    passage = random_text(rng, 100)
    texts = [f"{random_text(rng, rng.randint(25, 40))} {passage}" for _ in range(500)]
    texts += [
        f"{random_text(rng, prefix_length)} {passage}"
        for prefix_length in (4, 12, 20, 21)
    ]
    rows = list(enumerate([*texts, replace_random_words(rng, texts[7], 1)]))
    tile_row_counts = []
    original_open_tiles = near_dedup._open_tiles

    def spy_open_tiles(members, scratch):
        tile_row_counts.append(
            (tiles_df := original_open_tiles(members, scratch)).distinct().count()
        )
        return tiles_df

    monkeypatch.setattr(near_dedup, "_open_tiles", spy_open_tiles)
    monkeypatch.setattr(near_dedup, "CROWD_SIZE", 3)
    result_df = find_near_duplicates(documents(rows), NearDedupConfig(block_weight=900))
    assert collect_clusters(result_df) == brute_force_near_dedup(rows)
    assert tile_row_counts[0] < len(rows)


def test_tile_assignments_are_deduplicated_across_bands(spark):
    rows = [(bucket, n, n % 3, n) for bucket in range(32) for n in range(30)] + [
        (99, 30, 0, 30)
    ]
    members_df = spark.createDataFrame(rows, ["bucket", "doc_id", "block", "label"])
    with ScratchSpace(spark, "test") as scratch:
        assignments = near_dedup._open_tiles(members_df, scratch).collect()
    assert Counter(row.doc_id for row in assignments) == dict.fromkeys(range(30), 2)


def test_heavily_edited_copies_are_pruned_from_hot_buckets(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(near_dedup, "CROWD_SIZE", 1)
    edits = [[], [50], *[[20, 40, 60, 80]] * 6]
    rows = [
        (
            n,
            " ".join(
                f"own{n}" if pos in edit_positions else f"word{pos}"
                for pos in range(150)
            ),
        )
        for n, edit_positions in enumerate(edits)
    ]
    hot_bucket_df = spark.range(8).selectExpr(
        "0L AS bucket", "id AS doc_id", "id AS block", "id AS label"
    )
    with ScratchSpace(spark, "test") as scratch:
        remaining = near_dedup._prune_hot_buckets(
            hot_bucket_df, documents(rows), NearDedupConfig(), scratch
        ).collect()
    assert sorted(row.doc_id for row in remaining) == [0, 1]


def test_edge_case_rows(documents):
    rng = random.Random(3)
    long_text = random_text(rng, 150_000)
    nine_words = words(rng, 9)
    phrase = "a b c d e "
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        long_text,
        long_text + " end",
    ]
    texts += [
        " ".join(nine_words),
        " ".join(nine_words[:8]),
        phrase * 100,
        phrase * 90,
        phrase * 20,
    ]
    rows = [
        *enumerate(texts),
        (20, "twice"),
        (20, "twice"),
        (None, "twice"),
        (-5, "twice"),
    ]
    actual = collect_clusters(find_near_duplicates(documents(rows)))
    assert actual == brute_force_near_dedup(rows)
    assert [row[1] for row in actual] == [
        -5,
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        8,
        8,
        10,
        10,
        12,
        -5,
        -5,
    ]


def test_empty_input(documents):
    assert find_near_duplicates(documents([])).collect() == []


def test_sample_corpus(spark, sample):
    expected = brute_force_near_dedup(
        read_stored_rows(sample, "documents", "doc_id", "text")
    )
    assert collect_clusters(near_duplicate_classes(spark, sample)) == expected
