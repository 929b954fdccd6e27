"""Byte-level BPE encoding and decoding with a given rank file.

Each task splits a slice of texts into pre-tokens, deduplicates them and stores them as linked lists
of bytes. A shared priority queue returns the positions of the lowest-ranked pair; stale entries
are skipped and the rest are merged in one step. Runtime is linear in the number of bytes, even
within a single very long pre-token. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from creelhouse.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from creelhouse.llm.batches import to_list_array, split_batches, to_string_list
from creelhouse.llm.rank_queue import RankQueue

# Pre-tokenisation pattern for the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODE_BATCH_BYTES = 1 << 22
_NONE = -1


class Vocabulary:
    """BPE vocabulary in which a token's id is its rank. All 256 single bytes must be tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_idx]] * self.size + ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([*(rank for _, rank in merges), _NONE], np.int32)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each merged token pair, or -1 if it is not in the vocabulary."""
        return self._merged[
            lookup_sorted(self._pairs, left.astype(np.int64) * self.size + right)
        ]

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        pre_tokenise = regex.compile(self.pattern).findall
        pre_tokens_by_text = [
            pa.array(pre_tokenise(text), pa.binary()) for text in texts
        ]
        pre_tokens = pa.concat_arrays(pre_tokens_by_text).dictionary_encode()
        encoded = (
            _PreTokens(self, pre_tokens.dictionary).merged().take(pre_tokens.indices)
        )
        text_offsets = lengths_to_offsets(
            np.array([len(array) for array in pre_tokens_by_text])
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size))
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Tokenise the full ``text`` of each input row, returning ``doc_id`` and the token ``ids``.

    Null or empty text produces no tokens, and special tokens are not recognised. Null and duplicate
    document ids pass through, and other columns are ignored. If ``decoded`` is true, the same task
    also decodes the ids back to bytes, avoiding a second round trip to Python.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
            ids = vocabulary.encode(to_string_list(batch["text"]))
            result = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                result.append_column("decoded", vocabulary.decode(ids))
                if decoded
                else result
            )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts.mapInArrow(
        encode_batches, "doc_id BIGINT, ids ARRAY<INT>" + decoded * ", decoded BINARY"
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ``ids`` to bytes, returning ``doc_id`` and ``decoded``.

    A null list is treated as empty. A list with a null or out-of-vocabulary id decodes to null.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = vocabulary.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS ARRAY<INT>) AS ids"
    )
    return ids.mapInArrow(decode_batches, "doc_id BIGINT, decoded BINARY")


class _PreTokens:
    """Pre-tokens as doubly linked lists. Each token is stored at the position of its first byte."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.BinaryArray) -> None:
        self._vocabulary = vocabulary
        # A pre-token already in the vocabulary skips merging and becomes a single-node list.
        token_ids = (
            pc.index_in(pre_tokens, vocabulary.tokens).fill_null(_NONE).to_numpy()
        )
        pre_tokens = pc.if_else(pa.array(token_ids != _NONE), b"?", pre_tokens)
        lengths = pc.binary_length(pre_tokens).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = pc.binary_join(
            to_list_array(pre_tokens, np.array([len(pre_tokens)])), b""
        )[0].as_py()
        self._count = len(pre_tokens)
        self._owners = lengths_to_parent_indices(lengths).astype(np.int32)
        self._tokens = vocabulary.byte_ranks[np.frombuffer(data, np.uint8)]
        self._tokens[offsets[:-1][token_ids != _NONE]] = token_ids[token_ids != _NONE]
        positions = np.arange(len(data), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets[:-1][lengths > 0]] = _NONE
        self._after[offsets[1:][lengths > 0] - 1] = _NONE
        self._ranks = np.full(len(data), _NONE, np.int32)
        self._queue = RankQueue(vocabulary.size)
        self._enqueue(positions)

    def merged(self) -> pa.ListArray:
        """Merge until no mergeable pair remains, and return the token ids of each pre-token."""
        while self._queue:
            rank, positions = self._queue.pop()
            positions = positions[self._ranks[positions] == rank]
            if len(positions) > 1:
                positions = self._in_turn(rank, np.sort(positions))
            if len(positions):
                self._merge(rank, positions)
        has_token = self._tokens != _NONE
        counts = np.bincount(self._owners[has_token], minlength=self._count)
        return to_list_array(self._tokens[has_token], counts)

    def _enqueue(self, positions: np.ndarray) -> None:
        """Rank and enqueue the pairs starting at ``positions``, invalidating earlier entries."""
        positions = positions[self._after[positions] != _NONE]
        pairs = self._tokens[positions], self._tokens[self._after[positions]]
        self._ranks[positions] = ranks = self._vocabulary.merge_ranks(*pairs)
        self._queue.push(ranks, positions)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._after[positions]
        self._tokens[positions], self._tokens[right_positions] = rank, _NONE
        self._ranks[positions] = self._ranks[right_positions] = _NONE
        self._after[positions] = successors = self._after[right_positions]
        self._before[successors[successors != _NONE]] = positions[successors != _NONE]
        predecessors = self._before[positions]
        predecessors[1:][predecessors[1:] == positions[:-1]] = _NONE
        self._enqueue(np.concatenate([predecessors[predecessors != _NONE], positions]))

    def _in_turn(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the sorted ``positions`` that sequential left-to-right BPE would merge next.

        Where pairs overlap, every other pair is selected. A merge that creates a lower-ranked pair
        ends the step for its pre-token, and that pre-token's later positions are requeued.
        """
        parent_indices = self._owners[positions]
        if (parent_indices[1:] != parent_indices[:-1]).all():
            return positions
        overlap_groups = np.cumsum(
            np.append(True, self._after[positions[:-1]] != positions[1:])
        )
        selected = positions[concat_ranges(0, find_runs(overlap_groups)[1]) % 2 == 0]

        parent_indices = self._owners[selected]
        non_last_indices = np.flatnonzero(parent_indices[:-1] == parent_indices[1:])
        predecessors = self._before[selected[non_last_indices]]
        is_left_merged = (non_last_indices > 0) & (
            predecessors == self._after[selected[non_last_indices - 1]]
        )
        left = np.where(is_left_merged, rank, self._tokens[predecessors])
        right = self._tokens[self._after[self._after[selected[non_last_indices]]]]
        merged_tokens = np.full(len(non_last_indices), rank)
        new_ranks = np.stack(
            [
                np.where(
                    predecessors == _NONE,
                    _NONE,
                    self._vocabulary.merge_ranks(left, merged_tokens),
                ),
                self._vocabulary.merge_ranks(merged_tokens, right),
            ]
        )
        cutoffs = selected[
            non_last_indices[((new_ranks != _NONE) & (new_ranks < rank)).any(0)]
        ]
        if not len(cutoffs):
            return selected

        def is_deferred(candidates: np.ndarray) -> np.ndarray:
            cutoff = cutoffs[cutoffs.searchsorted(candidates) - 1]
            return (cutoff < candidates) & (
                self._owners[cutoff] == self._owners[candidates]
            )

        deferred = positions[is_deferred(positions)]
        self._queue.push(self._ranks[deferred], deferred)
        return selected[~is_deferred(selected)]
