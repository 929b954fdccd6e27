"""A counting quotient filter (Pandey, Bender, Johnson and Patro, SIGMOD 2017), built in bulk.

The high bits of a fingerprint (the quotient) select its home slot; only the remainder is stored.
Remainders with the same quotient form a sorted run starting at the first free slot at or after the
home slot. One bitmap marks occupied quotients and another marks run ends. A remainder seen more
than once is followed by a counter slot. Fingerprints are recoverable, so merging is lossless.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from creelhouse.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

FINGERPRINT_BITS = 40
FILTER_SCHEMA = "remainder_bits BIGINT, occupieds BINARY, run_ends BINARY, slots BINARY"
_MERGE_BATCH_ENTRIES = 1 << 20


class QuotientFilter(NamedTuple):
    """A serialised quotient filter. Slots are 64-bit integers; negative values are counters."""

    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    slots: bytes

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        quotients = _decode_bitmap(self.occupieds)
        ends = _decode_bitmap(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        values = np.frombuffer(self.slots, np.int64)[
            concat_ranges(starts, ends - starts)
        ]
        fingerprints = (
            np.repeat(quotients, ends - starts) << self.remainder_bits | values
        )
        counts = np.maximum(-np.append(values, 0)[1:], 1)
        return fingerprints[values >= 0], counts[values >= 0]


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
    """Build a filter from fingerprints below ``2 ** FINGERPRINT_BITS``, summing counts for each."""
    order = np.argsort(fingerprints, kind="stable")
    group_starts, _ = find_runs(fingerprints[order])
    fingerprints = fingerprints[order][group_starts]
    counts = np.add.reduceat(counts[order], group_starts)

    widths = 1 + (counts > 1)
    offsets = lengths_to_offsets(widths)
    remainder_bits = FINGERPRINT_BITS - int(offsets[-1]).bit_length()
    quotients = fingerprints >> remainder_bits
    slot_indices = np.maximum.accumulate(quotients - offsets[:-1]) + offsets[:-1]
    slots = np.zeros((slot_indices + widths).max(initial=0), np.int64)
    slots[slot_indices] = fingerprints & (1 << remainder_bits) - 1
    slots[slot_indices[counts > 1] + 1] = -counts[counts > 1]
    starts, lengths = find_runs(quotients)
    run_ends = (slot_indices + widths - 1)[starts + lengths - 1]
    return QuotientFilter(
        remainder_bits,
        _encode_bitmap(quotients),
        _encode_bitmap(run_ends),
        slots.tobytes(),
    )


def merge_filters(filters: Iterable[QuotientFilter]) -> QuotientFilter:
    """Merge the sorted runs of one or more filters, summing the counts per fingerprint."""
    buffered, num_pending = [], 0
    for quotient_filter in filters:
        buffered.append(quotient_filter.entries())
        num_pending += len(buffered[-1][0])
        if num_pending > _MERGE_BATCH_ENTRIES:
            buffered = [build_filter(*np.hstack(buffered)).entries()]
            num_pending = 0
    return build_filter(*np.hstack(buffered))


def _encode_bitmap(positions: np.ndarray) -> bytes:
    bits = np.zeros(positions.max(initial=0) + 1, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _decode_bitmap(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
