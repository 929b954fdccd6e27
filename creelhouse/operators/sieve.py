"""Bloom filter pre-filtering for joins that match few rows of a large table.

A size-bounded Bloom filter is built from the keys and broadcast. Rows that it rules out skip the
shuffle. The rest go through the exact join, so more keys affect performance but never correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.operators.lookup import lookup
from creelhouse.operators.salting import will_be_broadcast
from creelhouse.storage.scratch import ScratchSpace

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
WORDS = 1 << 18


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``on`` is definitely not in ``keys`` and possible matches."""
    return _probe_bloom_filter(
        rows, _build_bloom_filter(keys, _hash_expr(on)), _hash_expr(on)
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` is definitely unique and possible duplicates."""
    counts = rows.groupBy(F.expr(f"{_hash_expr(*key)} AS hashed")).count()
    return _probe_bloom_filter(
        rows,
        scratch.save(_build_bloom_filter(counts.where("count > 1"), "hashed")),
        _hash_expr(*key),
    )


def sparse_lookup(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Run ``lookup``, optimised for the case where most rows have no match in ``table``."""
    if will_be_broadcast(table):
        return lookup(rows, table, on)
    unmatched, candidates = split_by_bloom_filter(rows, table, on)
    return lookup(candidates, table, on).unionByName(
        unmatched, allowMissingColumns=True
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows whose ``on`` value appears in ``keys`` (a left semi join)."""
    candidates = (
        rows if will_be_broadcast(rows) else split_by_bloom_filter(rows, keys, on)[1]
    )
    return candidates.join(keys, on, "left_semi").select(rows.columns)


def _hash_expr(*key: str) -> str:
    return f"xxhash64({', '.join(f'string({name})' for name in key)})"


def _word(key_hash: str) -> str:
    return f"shiftright({key_hash}, 12) & {WORDS - 1} AS _word"


def _bitmask_expr(key_hash: str) -> str:
    return f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"


def _build_bloom_filter(keys: DataFrame, key_hash: str) -> DataFrame:
    return keys.groupBy(F.expr(_word(key_hash))).agg(
        F.expr(f"bit_or({_bitmask_expr(key_hash)}) AS _bits")
    )


def _probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key_hash: str
) -> tuple[DataFrame, DataFrame]:
    probed = rows.selectExpr("*", _word(key_hash)).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    unset_bits = f"{_bitmask_expr(key_hash)} & ~coalesce(_bits, 0)"
    unmatched = probed.where(f"{unset_bits} != 0")
    candidates = probed.where(f"{unset_bits} = 0")
    return unmatched.select(rows.columns), candidates.select(rows.columns)
