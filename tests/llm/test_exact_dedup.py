import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creelhouse.llm.exact_dedup import find_exact_duplicates
from creelhouse.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from creelhouse.llm.quotient_filter import FINGERPRINT_BITS, build_filter, merge_filters
from tests.llm.corpora import random_text, sha256

MAX_FINGERPRINT = 2**FINGERPRINT_BITS - 1
FINGERPRINTS = (
    st.integers(0, 9)
    | st.integers(0, MAX_FINGERPRINT)
    | st.integers(MAX_FINGERPRINT - 9, MAX_FINGERPRINT)
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    )


@settings(database=None, deadline=None)
@given(st.lists(st.lists(FINGERPRINTS, max_size=60), min_size=1, max_size=5))
def test_merge_filters_preserves_fingerprints_and_counts(partitions):
    filters = [
        build_filter(np.array(p, np.int64), np.ones(len(p), np.int64))
        for p in partitions
    ]
    expected = Counter(
        fingerprint for partition in partitions for fingerprint in partition
    )
    assert list(zip(*merge_filters(filters).entries())) == sorted(expected.items())


def test_merging_many_large_filters_is_lossless():
    fingerprints = np.random.default_rng(1).integers(0, MAX_FINGERPRINT, 400_000)
    quotient_filter = build_filter(fingerprints, np.ones_like(fingerprints))
    merged, counts = merge_filters([quotient_filter] * 7).entries()
    expected, input_counts = np.unique(fingerprints, return_counts=True)
    assert (merged == expected).all() and (counts == 7 * input_counts).all()


@pytest.mark.parametrize("fingerprint_bits", [60, 2])
def test_edge_case_rows_and_hot_key_with_and_without_collisions(
    documents, fingerprint_bits
):
    rng = random.Random(1)
    long_text = random_text(rng, 200_000)
    texts = [
        None,
        "",
        " ",
        "Été",
        "été",
        "ÉTé",
        "a\0",
        "a",
        long_text,
        long_text.upper(),
        long_text,
        long_text + ".",
    ]
    texts += ["Hot text"] * 200 + [random_text(rng, 4) for _ in range(100)]
    rows = [
        *enumerate(texts),
        (900, "twice"),
        (900, "twice"),
        (900, "other"),
        (None, "twice"),
    ]
    result_df = find_exact_duplicates(
        documents(rows), fingerprint_bits, copies_per_salt=16
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_exact_dedup(rows)


def test_empty_input(documents):
    assert find_exact_duplicates(documents([])).collect() == []


def test_sample_corpus(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    actual = sorted(map(tuple, exact_copies(spark, sample).collect()))
    assert actual == sorted(conn.sql(EXACT_DUPLICATES_SQL).fetchall())
