import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from creelhouse.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from creelhouse.llm.queries import load_vocabulary, token_round_trips
from creelhouse.llm.rank_queue import RankQueue
from tests.llm.corpora import get_executed_plan, random_text, sha256, read_stored_rows


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary)


def test_rank_queue_pops_lowest_rank_across_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, -1, 4096, 63, 64]), np.arange(6))
    assert queue.pop()[0] == 63
    queue.push(np.array([0, 64]), np.array([7, 8]))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [(0, [7]), (64, [1, 5, 8]), (4096, [3]), (299_999, [0])]


@pytest.mark.parametrize("seed", range(40))
def test_encoding_matches_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)}
    )
    rng.shuffle(tokens)
    byte_tokens = [bytes([byte]) for byte in range(256)]
    vocab = Vocabulary({token: rank for rank, token in enumerate(byte_tokens + tokens)})
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 60))) for _ in range(60)] + [
        "ab" * 50
    ]
    assert vocab.encode(texts).to_pylist() == list(
        map(make_reference_encoder(vocab), texts)
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text() | st.text("ab's \n\t\x1c\x85\xa0 1é"), min_size=1, max_size=8)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_and_very_long_pre_tokens(documents, vocabulary, expected_ids):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "<|endoftext|>",
        "漢字🙂\0",
        "a" * 50_001,
        " " * 9_999,
        "=-" * 9_000,
    ]
    texts += [random_text(rng, 8_000).replace(" ", ""), random_text(rng, 100_000)]
    rows = [*enumerate(texts), (50, "twice"), (50, "twice"), (None, "no id")]
    encoded_df = encode_texts(documents(rows), vocabulary)
    assert encoded_df.collect() == [(i, expected_ids(text or "")) for i, text in rows]
    decoded = decode_ids(encoded_df, vocabulary).collect()
    assert [tuple(row) for row in decoded] == [
        (i, (text or "").encode()) for i, text in rows
    ]
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_decode_handles_null_and_out_of_range_ids(spark, vocabulary):
    rows = [(1, None), (2, [10**6]), (3, [-1]), (4, [None])]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id LONG, ids ARRAY<INT>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [b"", None, None, None]


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="byte 0"):
        Vocabulary({b"a": 0})


def test_empty_input(documents, vocabulary):
    assert encode_texts(documents([]), vocabulary, decoded=True).collect() == []


def test_sample_corpus(spark, sample, expected_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
        for ids in [expected_ids(text)]
    ]
    assert sorted(map(tuple, token_round_trips(spark, sample).collect())) == sorted(
        expected
    )
