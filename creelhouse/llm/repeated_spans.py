"""Find and remove substrings repeated across documents using a content-sharded suffix array.

1. Documents are packed into chunks and materialised once. They are not shuffled again.
2. The window anchors of each chunk are counted to find those that occur in multiple documents.
3. Only short segments of text around those anchors are shuffled to the anchor's shard. Suffixes
   with the same first ``min_length`` bytes have the same anchor, so they are co-located.
4. Each shard builds its suffix array and traverses the LCP interval tree for maximal repeats.

Repeats are maximal within segments; a longer passage is covered by overlapping repeats. To avoid
skew from frequent phrases, segments are deduplicated within each chunk before the shuffle, and the
windows of a hot anchor are partitioned individually by their own hashes. Hashes are only used for
partitioning: all matches are based on byte comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creelhouse.llm.arrays import (
    lookup_sorted,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    group_indices_by_value,
    find_runs,
)
from creelhouse.llm.batches import (
    bind_settings,
    to_bytes_list,
    pack_arrays,
    split_batches,
    unpack,
)
from creelhouse.llm.chunks import Chunk, AnchorRuns, anchor_length
from creelhouse.llm.frames import select_texts_with_id, save_bucketed
from creelhouse.llm.suffix_array import Repeats, Segments, find_maximal_repeats
from creelhouse.storage.scratch import ScratchSpace

MIN_SHARDS = 16
# Each chunk stores its document count per anchor in a single byte.
_MAX_DOCUMENT_COUNT = 255


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    ``min_length`` is the minimum repeat length in bytes. The other fields control task size and do
    not affect results. An anchor found in more than ``hot_documents`` documents is treated as a
    hot key and distributed across all shards.
    """

    min_length: int = 50
    chunk_bytes: int = 1 << 22
    chunks_per_shard: int = 4
    segments_per_shard: int = 50_000
    hot_documents: int = 20_000

    def __post_init__(self) -> None:
        if not 2 <= self.min_length <= 1000:
            raise ValueError("min_length must lie between 2 and 1000")

    @property
    def segment_windows(self) -> int:
        return self.min_length - anchor_length(self.min_length) + 1

    @property
    def segment_bytes(self) -> int:
        return self.min_length + self.segment_windows - 1


def remove_repeats(
    documents: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove from each text every repeat that also occurs in a document with a smaller ``doc_id``.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start`` and
    ``end``), and the ``kept`` bytes, which may end mid-character. Texts are processed in full as
    UTF-8, with null treated as empty. Repeats are detected on the original input and never cross
    document boundaries. Rows with the same ID are not deduplicated against each other and are all
    returned. Rows with a null ID are dropped, and other columns are ignored.
    """
    index = _build_index(documents, search)
    spans_df = index.shards.applyInArrow(
        bind_settings(_find_duplicate_spans, search), "chunk BIGINT, part BINARY"
    )
    return _with_parts(index.chunks, spans_df).mapInArrow(
        _remove_spans,
        "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
        "kept BINARY",
    )


def find_repeat_groups(
    documents: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return a row with ``doc_id`` and ``start`` for every occurrence of each maximal ``repeat``.

    Only repeats that occur in at least two documents are included. Nulls and duplicate IDs are
    handled as in ``remove_repeats``.
    """
    index = _build_index(documents, search)
    repeats_df = index.shards.applyInArrow(
        bind_settings(_list_repeats, search),
        "repeat BINARY, segment BINARY, offset BIGINT",
    )
    occurrences_df = index.marked_chunks.mapInArrow(
        partial(_list_segments, search), "segment BINARY, doc_id BIGINT, start BIGINT"
    )
    return occurrences_df.join(repeats_df, "segment").selectExpr(
        "repeat", "doc_id", "start + offset AS start"
    )


class _AnchorIndex(NamedTuple):
    chunks: DataFrame
    marked_chunks: DataFrame
    shards: GroupedData


def _build_index(documents: DataFrame, search: RepeatSearchConfig) -> _AnchorIndex:
    scratch = ScratchSpace(documents.sparkSession, "repeats")
    packed_df = select_texts_with_id(documents).mapInArrow(
        partial(_pack_chunks, search), "body BINARY"
    )
    chunks_df = save_bucketed(
        packed_df.withColumn("chunk", F.monotonically_increasing_id()), scratch, "chunk"
    )
    message_schema = "shard BIGINT, chunk BIGINT, part BINARY"
    num_shards = MIN_SHARDS + chunks_df.count() // search.chunks_per_shard
    shared_anchors_df, metrics = scratch.save_measuring(
        chunks_df.mapInArrow(
            partial(_emit_anchor_counts, search, num_shards), message_schema
        )
        .groupBy("shard")
        .applyInArrow(
            bind_settings(_find_shared_anchors, search),
            "chunk BIGINT, part BINARY, load BIGINT",
        ),
        load="coalesce(sum(load), 0)",
    )
    marked_df = _with_parts(chunks_df, shared_anchors_df).withColumn(
        "anchor_shards", F.lit(num_shards)
    )
    num_shards = MIN_SHARDS + metrics["load"] // search.segments_per_shard
    segments_df = marked_df.mapInArrow(
        partial(_emit_segments, search, num_shards),
        f"{message_schema}, settled BOOLEAN",
    )
    return _AnchorIndex(chunks_df, marked_df, segments_df.groupBy("shard"))


def _with_parts(chunks_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Left-join each chunk to its collected ``parts``, which are bounded by the chunk's size."""
    parts_df = messages.groupBy("chunk").agg(F.collect_list("part").alias("parts"))
    return chunks_df.join(parts_df.hint("shuffle_hash"), "chunk", "left")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Chunk, dict]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            yield Chunk(*unpack(row.pop("body"))), row


def _concat_parts(parts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the concatenated columns of packed parts and each first-column entry's part index."""
    columns = list(zip(*map(unpack, parts)))
    sizes = np.array([len(values) for values in columns[0]])
    return [np.concatenate(column) for column in columns], lengths_to_parent_indices(
        sizes
    )


def _pack_chunks(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in split_batches(batches, search.chunk_bytes):
        texts = to_bytes_list(batch["text"])
        offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        body = pack_arrays(
            batch["doc_id"].to_numpy(),
            offsets,
            np.frombuffer(b"".join(texts), np.uint8),
        )
        yield pa.record_batch({"body": [body]})


def _compute_anchor_tags(anchors: np.ndarray, shards: int) -> np.ndarray:
    """Encode each anchor as a shard ID plus a 32-bit tag. Collisions only shuffle extra text."""
    return (anchors % np.uint64(shards << 32)).view(np.int64)


def _emit_anchor_counts(
    search: RepeatSearchConfig, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each chunk's anchor tags and their document counts, grouped by shard."""
    for chunk, row in _opened(batches):
        runs = chunk.stretches(search.min_length)
        anchors, anchor_ids = np.unique(
            _compute_anchor_tags(runs.anchor, shards), return_inverse=True
        )
        anchor_doc_pairs = np.sort(anchor_ids << 32 | runs.document)
        counts = np.minimum(
            np.bincount(anchor_doc_pairs[find_runs(anchor_doc_pairs)[0]] >> 32),
            _MAX_DOCUMENT_COUNT,
        )
        tags, counts = anchors.astype(np.uint32), counts.astype(np.uint8)
        messages = [
            {
                "shard": shard,
                "chunk": row["chunk"],
                "part": pack_arrays(tags[indices], counts[indices]),
            }
            for shard, indices in group_indices_by_value(anchors >> 32)
        ]
        if messages:
            yield pa.RecordBatch.from_pylist(messages)


def _find_shared_anchors(search: RepeatSearchConfig, shard: pa.Table) -> pa.Table:
    """Return each chunk's anchors that occur in multiple documents, flagging the hot ones."""
    (tags, counts), part_indices = _concat_parts(shard["part"].to_pylist())
    tag_ids = np.unique(tags, return_inverse=True)[1]
    totals = np.bincount(tag_ids, counts)[tag_ids]
    shared_indices = np.flatnonzero(totals > 1)
    anchors = shard["shard"][0].as_py() << 32 | tags[shared_indices].astype(np.int64)
    is_hot = totals[shared_indices] > search.hot_documents
    loads = np.where(is_hot, search.segment_windows, 1) * counts[shared_indices]
    chunk_ids = shard["chunk"].to_pylist()
    rows = [
        {
            "chunk": chunk_ids[i],
            "part": pack_arrays(anchors[indices], is_hot[indices]),
            "load": loads[indices].sum(),
        }
        for i, indices in group_indices_by_value(part_indices[shared_indices])
    ]
    schema = pa.schema({"chunk": pa.int64(), "part": pa.binary(), "load": pa.int64()})
    return pa.Table.from_pylist(rows, schema)


def _extract_shared_segments(
    search: RepeatSearchConfig, chunk: Chunk, row: dict
) -> tuple[AnchorRuns, Segments]:
    """Return the chunk's runs that have a shared anchor, along with their text segments."""
    (anchors, is_hot), _ = _concat_parts(row["parts"])
    order = np.argsort(anchors)
    runs = chunk.stretches(search.min_length)
    match_indices = lookup_sorted(
        anchors[order], _compute_anchor_tags(runs.anchor, row["anchor_shards"])
    )
    hot_anchors = np.sort(anchors[is_hot])
    max_windows = np.where(
        is_hot[order[match_indices[match_indices >= 0]]], 1, search.segment_windows
    )
    runs = runs.take(match_indices >= 0).split(max_windows)
    is_hot_run = (
        lookup_sorted(
            hot_anchors, _compute_anchor_tags(runs.anchor, row["anchor_shards"])
        )
        >= 0
    )
    runs.anchor[is_hot_run] = chunk.window_hashes(
        runs.start[is_hot_run], search.min_length
    )
    lengths = runs.windows + search.min_length - 1
    return runs, Segments.cut(chunk.data, runs.start, lengths, search.segment_bytes)


class _DeduplicatedSegments(NamedTuple):
    """Dictionary-encoded segments.

    ``number`` maps each occurrence to a distinct segment ID, which indexes the other fields.
    """

    number: np.ndarray
    example: np.ndarray
    first_id: np.ndarray
    copied: np.ndarray

    @classmethod
    def of(
        cls, segments: Segments, doc_ids: np.ndarray, has_duplicates: np.ndarray | bool
    ) -> _DeduplicatedSegments:
        key_type = pa.binary(segments.width + 2)
        keys = pa.Array.from_buffers(
            key_type, len(doc_ids), [None, pa.py_buffer(segments.rows)]
        )
        segment_ids = keys.dictionary_encode().indices.to_numpy().astype(np.intp)
        representatives = np.empty(segment_ids.max() + 1, np.intp)
        representatives[segment_ids] = np.arange(len(segment_ids))
        min_doc_ids = doc_ids[representatives]
        np.minimum.at(min_doc_ids, segment_ids, doc_ids)
        in_multiple_docs = (
            np.bincount(
                segment_ids, has_duplicates | (doc_ids > min_doc_ids[segment_ids])
            )
            > 0
        )
        return cls(segment_ids, representatives, min_doc_ids, in_multiple_docs)


def _emit_segments(
    search: RepeatSearchConfig, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit segments by shard, excluding those found in an earlier document of the same chunk.

    Those are known duplicates, so only their spans are emitted. The spans are flagged ``settled``
    and pass through a shard unchanged before being joined back to the chunk.
    """
    for chunk, row in _opened(batches):
        if not row["parts"]:
            continue
        runs, segments = _extract_shared_segments(search, chunk, row)
        doc_ids = chunk.doc_ids[runs.document]
        starts = runs.start.astype(np.uint32)
        deduped = _DeduplicatedSegments.of(segments, doc_ids, False)
        has_duplicates = deduped.copied[deduped.number]
        seen_earlier = doc_ids > deduped.first_id[deduped.number]
        duplicate_spans = _pack_spans(
            starts[seen_earlier], segments.lengths[seen_earlier]
        )
        parts = [(int(runs.anchor.sum()) % shards, duplicate_spans, True)]
        first_indices = np.flatnonzero(~seen_earlier)
        for shard, indices in group_indices_by_value(
            runs.anchor[first_indices] % np.uint64(shards)
        ):
            indices = first_indices[indices]
            part = pack_arrays(
                doc_ids[indices],
                starts[indices],
                has_duplicates[indices],
                segments.rows[indices].ravel(),
            )
            parts.append((shard, part, False))
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "chunk": row["chunk"],
                    "part": part,
                    "settled": is_resolved,
                }
                for shard, part, is_resolved in parts
            ]
        )


class _Shard:
    """The segments assigned to one shard, and the maximal repeats among them."""

    def __init__(self, search: RepeatSearchConfig, messages: pa.Table) -> None:
        (self.doc_ids, self.starts, has_duplicates, rows), part_indices = _concat_parts(
            messages["part"].to_pylist()
        )
        self.chunks = messages["chunk"].to_numpy()[part_indices]
        input_segments = Segments(rows.reshape(len(part_indices), -1))
        self.folded = _DeduplicatedSegments.of(
            input_segments, self.doc_ids, has_duplicates
        )
        self.segments = Segments(input_segments.rows[self.folded.example])
        self.repeats = find_maximal_repeats(
            self.segments, self.folded.copied, search.min_length
        )

    def follows_another(self) -> np.ndarray:
        """Flag occurrences whose repeat also appears under a doc ID below the segment's minimum."""
        min_doc_ids = self.folded.first_id[self.repeats.segment]
        return (
            min_doc_ids
            > np.minimum.reduceat(min_doc_ids, find_runs(self.repeats.group)[0])[
                self.repeats.group
            ]
        )


def _find_duplicate_spans(search: RepeatSearchConfig, messages: pa.Table) -> pa.Table:
    """Return each chunk's repeated spans, excluding those in the repeat's first document."""
    is_resolved = messages["settled"].to_numpy()
    resolved_spans = messages.filter(is_resolved).select(["chunk", "part"])
    if is_resolved.all():
        return resolved_spans
    shard = _Shard(search, messages.filter(~is_resolved))
    seen_earlier = shard.follows_another()
    duplicates = Repeats(*(column[seen_earlier] for column in shard.repeats))
    # Merge spans per distinct segment first, then expand them to every occurrence of the segment.
    stride = search.segment_bytes + 1
    starts = duplicates.segment * stride + duplicates.offset
    starts, ends = merge_spans(starts, starts + duplicates.length)
    span_indices = pa.ListArray.from_arrays(
        starts.searchsorted(np.arange(len(shard.segments.rows) + 1) * stride),
        np.arange(len(starts)),
    ).take(shard.folded.number)
    occurrence_indices = span_indices.value_parent_indices().to_numpy()
    span_indices = span_indices.flatten().to_numpy()

    duplicate_indices = np.flatnonzero(
        shard.doc_ids > shard.folded.first_id[shard.folded.number]
    )
    lengths = np.append(
        (ends - starts)[span_indices],
        shard.segments.lengths[shard.folded.number[duplicate_indices]],
    )
    starts = np.append(
        shard.starts[occurrence_indices] + starts[span_indices] % stride,
        shard.starts[duplicate_indices],
    )
    rows = [
        {"chunk": chunk_id, "part": _pack_spans(starts[indices], lengths[indices])}
        for chunk_id, indices in group_indices_by_value(
            shard.chunks[np.append(occurrence_indices, duplicate_indices)]
        )
    ]
    return pa.concat_tables(
        [resolved_spans, pa.Table.from_pylist(rows, resolved_spans.schema)]
    )


def _pack_spans(starts: np.ndarray, lengths: np.ndarray) -> bytes:
    starts, ends = merge_spans(starts, starts + lengths)
    return pack_arrays(starts.astype(np.uint32), (ends - starts).astype(np.uint32))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, row in _opened(batches):
        (starts, lengths), _ = _concat_parts(
            row["parts"] or [_pack_spans(np.empty(0), np.empty(0))]
        )
        starts, ends = merge_spans(starts, starts + lengths)
        # Merging can join spans from adjacent documents, so split them at document boundaries.
        boundaries = np.unique(chunk.offsets)
        split_points = boundaries[
            starts.searchsorted(boundaries) > ends.searchsorted(boundaries, "right")
        ]
        starts = np.sort(np.append(starts, split_points))
        ends = np.sort(np.append(ends, split_points))
        span_offsets = starts.searchsorted(chunk.offsets)
        doc_starts = chunk.offsets[lengths_to_parent_indices(np.diff(span_offsets))]
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        endpoints = np.column_stack([starts, ends]).ravel()
        sizes = np.diff(endpoints, prepend=0, append=len(chunk.data))
        retained_bytes = chunk.data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        retained_offsets = (
            chunk.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained_bytes)]
        yield pa.record_batch(
            {
                "doc_id": chunk.doc_ids,
                "n_bytes": np.diff(chunk.offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(chunk.doc_ids), buffers),
            }
        )


def _hash_segments(segments: Segments) -> pa.Array:
    return pa.array(
        [hashlib.sha256(row).digest() for row in segments.rows], pa.binary()
    )


def _list_repeats(search: RepeatSearchConfig, messages: pa.Table) -> pa.Table:
    """Return a shard's repeats found in multiple documents, with offsets into distinct segments."""
    schema = pa.schema(
        {"repeat": pa.binary(), "segment": pa.binary(), "offset": pa.int64()}
    )
    messages = messages.filter(~messages["settled"].to_numpy())
    if not len(messages):
        return schema.empty_table()
    shard = _Shard(search, messages)
    in_other_doc = shard.follows_another() | shard.folded.copied[shard.repeats.segment]
    in_multiple_docs = (np.bincount(shard.repeats.group, in_other_doc) > 0)[
        shard.repeats.group
    ]
    _, lengths, segment_ids, offsets = (
        column[in_multiple_docs] for column in shard.repeats
    )
    texts = [
        shard.segments.rows[segment_id, offset : offset + length].tobytes()
        for length, segment_id, offset in zip(lengths, segment_ids, offsets)
    ]
    return pa.table(
        [texts, _hash_segments(shard.segments).take(segment_ids), offsets],
        schema=schema,
    )


def _list_segments(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for chunk, row in _opened(batches):
        if row["parts"]:
            runs, segments = _extract_shared_segments(search, chunk, row)
            yield pa.record_batch(
                {
                    "segment": _hash_segments(segments),
                    "doc_id": chunk.doc_ids[runs.document],
                    "start": runs.start - chunk.offsets[runs.document],
                }
            )
