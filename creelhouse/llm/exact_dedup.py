"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Each partition counts its fingerprints in one filter per shard of the fingerprint space, and the
filters are merged by shard. Only texts whose fingerprint occurs more than once are re-read and
compared. The count also determines how many salts a large duplicate group needs to avoid skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.llm.arrays import group_indices_by_value
from creelhouse.llm.batches import to_bytes_list, split_batches
from creelhouse.llm.frames import join_texts, select_texts_with_id
from creelhouse.llm.quotient_filter import (
    FILTER_SCHEMA,
    FINGERPRINT_BITS,
    QuotientFilter,
    build_filter,
    merge_filters,
)
from creelhouse.operators.salting import salted_lookup
from creelhouse.storage.scratch import ScratchSpace

FINGERPRINTS_PER_SHARD = 1 << 20
MIN_SHARDS = 16
MAX_SALTS = 4096
_HASH_BATCH_BYTES = 1 << 22


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 60, copies_per_salt: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if all their bytes match after lower-casing A-Z; null is treated as empty.
    The largest ``doc_id`` in each group is kept. Every occurrence of a duplicate row is counted and
    returned, rows with a null id are dropped, and other columns are ignored. Lowering
    ``fingerprint_bits`` (at most 60) only adds candidates to verify and never changes the result.
    """
    scratch = ScratchSpace(documents.sparkSession, "exact-copies")
    fingerprint_expr = (
        f"bigint(conv(left(text_sha256, 15), 16, 10)) & {2**fingerprint_bits - 1}"
    )
    digests, metrics = scratch.save_measuring(
        select_texts_with_id(documents)
        .mapInArrow(_hash_batches, "doc_id BIGINT, text_sha256 STRING")
        .withColumn("fingerprint", F.expr(fingerprint_expr)),
        documents="count(*)",
    )
    shards = MIN_SHARDS + metrics["documents"] // FINGERPRINTS_PER_SHARD
    duplicate_slots = scratch.save(
        digests.select("fingerprint")
        .mapInArrow(
            partial(_build_partition_filters, shards=shards),
            f"shard BIGINT, {FILTER_SCHEMA}",
        )
        .groupBy("shard")
        .applyInArrow(_find_duplicate_fingerprints, "slot BIGINT, copies BIGINT")
    )
    doc_slots = digests.selectExpr(
        "doc_id", "text_sha256", f"{_slot_expr(shards)} AS slot"
    )
    docs_with_counts = scratch.save(
        salted_lookup(doc_slots, duplicate_slots, "slot", doc_slots).drop("slot")
    )

    unique_docs = docs_with_counts.where("copies IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "text_sha256"
    )
    salts_expr = f"least(ceil(copies / {copies_per_salt}), {MAX_SALTS}) AS salts"
    candidates = (
        docs_with_counts.where("copies > 1")
        .selectExpr("doc_id", "text_sha256", salts_expr)
        .distinct()
    )
    return unique_docs.unionByName(
        _verify_candidates(candidates, documents, scratch)
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def _slot_expr(shards: int) -> str:
    """Return the SQL for a fingerprint's slot: its shard followed by the bits the filter stores."""
    return f"fingerprint % {shards << FINGERPRINT_BITS}"


def _verify_candidates(
    candidates: DataFrame, documents: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Verify candidate duplicates by grouping on their full normalised text."""
    texts = scratch.save(
        join_texts(candidates, documents).mapInArrow(
            _normalise_batches,
            "doc_id BIGINT, text_sha256 STRING, salts BIGINT, text BINARY",
        )
    )
    groups = (
        texts.groupBy("text", "salts")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumn("salt", F.expr("explode(sequence(0, salts - 1))"))
    )
    salted_texts = texts.withColumn("salt", F.expr("pmod(xxhash64(doc_id), salts)"))
    return salted_texts.join(groups, ["text", "salt"]).select(
        "doc_id", "keep_id", "group_size", "text_sha256"
    )


def _normalise_and_hash(batch: pa.RecordBatch) -> tuple[list[bytes], list[str]]:
    texts = [text.lower() for text in to_bytes_list(batch["text"])]
    return texts, [hashlib.sha256(text).hexdigest() for text in texts]


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _HASH_BATCH_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_sha256": _normalise_and_hash(batch)[1]}
        )


def _normalise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _HASH_BATCH_BYTES):
        texts, digests = _normalise_and_hash(batch)
        # The join fans out on duplicate ids, so keep only rows whose text matches their digest.
        digest_matches = np.equal(digests, batch["text_sha256"].to_pylist())
        yield batch.drop_columns("text").append_column("text", pa.array(texts)).filter(
            digest_matches
        )


def _build_partition_filters(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    fingerprint_arrays = [batch["fingerprint"].to_numpy() for batch in batches]
    if not fingerprint_arrays:
        return
    high_bits, low_bits = np.divmod(
        np.concatenate(fingerprint_arrays), 1 << FINGERPRINT_BITS
    )
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard,
                **build_filter(low_bits[indices], np.ones_like(indices))._asdict(),
            }
            for shard, indices in group_indices_by_value(high_bits % shards)
        ]
    )


def _find_duplicate_fingerprints(shard: pa.Table) -> pa.Table:
    filters = (QuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist())
    fingerprints, counts = merge_filters(filters).entries()
    slots = shard["shard"][0].as_py() << FINGERPRINT_BITS | fingerprints
    return pa.table({"slot": slots[counts > 1], "copies": counts[counts > 1]})
