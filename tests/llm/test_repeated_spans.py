import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creelhouse.llm.arrays import lengths_to_offsets
from creelhouse.llm.queries import repeated_passages
from creelhouse.llm.repeated_spans import (
    RepeatSearchConfig,
    remove_repeats,
    find_repeat_groups,
)
from creelhouse.llm.suffix_array import Segments, find_maximal_repeats
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    sha256,
    read_stored_rows,
)

SMALL_TASK_SETTINGS = {
    "chunk_bytes": 3000,
    "segments_per_shard": 200,
    "hot_documents": 8,
}


def brute_force_span_removal(rows, min_length=50):
    rows = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_by_ngram = {}
    for doc_id, data in sorted(rows):
        for start in range(len(data) - min_length + 1):
            first_doc_by_ngram.setdefault(data[start : start + min_length], doc_id)
    result = []
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_doc_by_ngram[data[start : start + min_length]] < doc_id:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        result.append((doc_id, len(data), spans, retained_bytes))
    return sorted(result)


def collect_removals(df):
    rows = df.collect()
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab\0", min_size=2, max_size=9), st.booleans(), min_size=1)
)
def test_finds_all_maximal_repeats_and_their_occurrences(duplicate_flags):
    texts = [text.encode() for text in duplicate_flags]
    lengths = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    segments = Segments.cut(data, lengths_to_offsets(lengths)[:-1], lengths, 9)
    actual = defaultdict(list)
    repeats = find_maximal_repeats(segments, np.array([*duplicate_flags.values()]), 2)
    for group, length, segment, start in zip(*repeats):
        actual[group].append((texts[segment][start : start + length], segment, start))

    substring_index = defaultdict(list)
    for segment, (text, is_duplicated) in enumerate(
        zip(texts, duplicate_flags.values())
    ):
        for copy in range(1 + is_duplicated):
            padded = [(segment, copy), *text, (segment, copy)]
            for start in range(len(text)):
                for end in range(start + 2, len(text) + 1):
                    substring_index[text[start:end]].append(
                        (segment, start, padded[start], padded[end + 1])
                    )
    expected = [
        sorted({(repeat, segment, start) for segment, start, _, _ in matches})
        for repeat, matches in substring_index.items()
        if len({match[2] for match in matches}) > 1
        and len({match[3] for match in matches}) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(expected)


@pytest.mark.parametrize("tasks", [{}, SMALL_TASK_SETTINGS])
def test_duplicates_shared_passages_and_edge_case_rows(documents, tasks):
    rng = random.Random(1)
    base, passage, self_repeat, source = (
        random_text(rng, count, "abcdefgh") for count in (80, 25, 20, 30)
    )
    texts = [replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(30)]
    texts += [
        f"{random_text(rng, rng.randint(0, 20))}{passage}{random_text(rng, 3)}"
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        self_repeat * 3,
        "é" * 300,
        "xé" + "é" * 40,
        "\0" * 70,
        "\0" * 51,
    ]
    rng.shuffle(texts)
    texts += [
        source[:30],
        source[30:60],
        source,
        f"<{source[60:109]}>",
        f"<{source[70:120]}>",
    ]
    duplicate_text = random_text(rng, 30)
    rows = [
        *enumerate(texts, -3),
        (500, duplicate_text),
        (500, duplicate_text),
        (None, base),
    ]
    rng.shuffle(rows)
    assert collect_removals(
        remove_repeats(documents(rows), RepeatSearchConfig(**tasks))
    ) == brute_force_span_removal(rows)


@pytest.mark.parametrize("length", [2, 7, 13])
def test_dense_random_repeats(documents, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 150)))) for i in range(80)]
    result_df = remove_repeats(
        documents(rows), RepeatSearchConfig(length, **SMALL_TASK_SETTINGS)
    )
    assert collect_removals(result_df) == brute_force_span_removal(rows, length)


def test_texts_spanning_many_chunks(documents):
    rng = random.Random(2)
    long_text = random_text(rng, 50_000)
    rows = [(2, replace_random_words(rng, long_text, 500)), (1, long_text)]
    result_df = remove_repeats(documents(rows), RepeatSearchConfig(chunk_bytes=10_000))
    assert collect_removals(result_df) == brute_force_span_removal(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(documents, rows):
    assert collect_removals(
        remove_repeats(documents(rows))
    ) == brute_force_span_removal(rows)


def test_repeat_groups_include_every_document_containing_the_passage(documents):
    rng = random.Random(3)
    passage = random_text(rng, 30, "abcdefgh")
    delimiters = "0123456789IJKLMNOPQR"
    texts = [
        f"{random_text(rng, 9, 'xyz')}{delimiter}{passage}{delimiter}"
        for delimiter in delimiters
    ]
    rows = [*enumerate(texts), (99, random_text(rng, 20) * 2)]
    doc_ids_by_repeat = defaultdict(set)
    covered_offsets = defaultdict(set)
    for repeat, doc_id, start in find_repeat_groups(
        documents(rows), RepeatSearchConfig(50, 1500)
    ).collect():
        assert texts[doc_id][start : start + len(repeat)].encode() == repeat
        doc_ids_by_repeat[bytes(repeat)].add(doc_id)
        covered_offsets[doc_id].update(range(start, start + len(repeat)))
    assert all(
        len(repeat) >= 50 and len(ids) == len(delimiters)
        for repeat, ids in doc_ids_by_repeat.items()
    )
    assert [len(offsets) for offsets in covered_offsets.values()] == [
        len(passage)
    ] * len(delimiters)


def test_sample_corpus(spark, sample):
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force_span_removal(
            read_stored_rows(sample, "documents", "doc_id", "text")
        )
    ]
    assert sorted(map(tuple, repeated_passages(spark, sample).collect())) == expected
