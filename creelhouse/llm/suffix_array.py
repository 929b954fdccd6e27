"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that share a prefix form a longest common prefix (LCP) interval of the suffix array. These
intervals nest into a tree that can be traversed in one pass with a stack. An interval's prefix is
right-maximal. It is a maximal repeat if it is also left-diverse, meaning that its occurrences are
not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from creelhouse.llm.arrays import lengths_to_parent_indices, concat_ranges, find_runs

# Sentinel for a suffix with no preceding byte, or an interval whose preceding bytes differ.
_DIVERSE = -1


class Segments:
    """Short byte strings as rows of a matrix: zero-padded bytes, then a big-endian 16-bit length.

    This encoding preserves the lexicographic order of the strings.
    """

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        self.width = rows.shape[1] - 2
        self.lengths = rows[:, -2].astype(np.int64) << 8 | rows[:, -1]

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> Segments:
        padded = np.append(data, np.zeros(width + 2, np.uint8))
        rows = sliding_window_view(padded, width + 2)[starts]
        rows *= np.tri(width + 1, width + 2, -1, np.uint8)[lengths]
        rows[:, -2], rows[:, -1] = lengths >> 8, lengths & 255
        return cls(rows)

    def keys(self) -> np.ndarray:
        """Return a sort key for each row."""
        return self.rows.view(f"S{self.width + 2}").ravel()


class Repeats(NamedTuple):
    """Repeat occurrences. Entries in the same ``group`` are contiguous and share a ``length``."""

    group: np.ndarray
    length: np.ndarray
    segment: np.ndarray
    offset: np.ndarray


def find_maximal_repeats(
    segments: Segments, has_duplicates: np.ndarray, min_length: int
) -> Repeats:
    """Return all occurrences of maximal repeats of at least ``min_length`` bytes.

    ``segments`` must be distinct. A segment flagged in ``has_duplicates`` represents several
    identical segments, so it counts as a repeat on its own.
    """
    counts = segments.lengths - min_length + 1
    segment_ids = lengths_to_parent_indices(counts)
    offsets = concat_ranges(0, counts)
    data = segments.rows.ravel()
    starts = segment_ids * (segments.width + 2) + offsets
    suffixes = Segments.cut(
        data, starts, segments.lengths[segment_ids] - offsets, segments.width
    )
    order = np.argsort(suffixes.keys())
    suffixes = Segments(suffixes.rows[order])
    segment_ids = segment_ids[order]
    offsets = offsets[order]
    left_bytes = np.where(
        offsets > 0, data[starts[order] - 1].astype(np.int64), _DIVERSE
    )
    lcp = _compute_lcp_array(suffixes)
    lcp[lcp < min_length] = 0

    # Prune intervals whose suffixes all follow the same byte: they contain no maximal repeats.
    interval_starts, sizes = find_runs(np.cumsum(np.roll(lcp, 1) == 0))
    min_left = np.minimum.reduceat(left_bytes, interval_starts)
    max_left = np.maximum.reduceat(left_bytes, interval_starts)
    is_candidate = (sizes > 1) & ((min_left != max_left) | (min_left == _DIVERSE))
    candidate_indices = concat_ranges(
        interval_starts[is_candidate], sizes[is_candidate]
    )
    intervals = _iter_left_diverse_intervals(
        lcp[candidate_indices].tolist(), left_bytes[candidate_indices].tolist()
    )
    lengths, interval_starts, sizes = np.fromiter(intervals, np.dtype((np.int64, 3))).T

    is_unmatched = np.maximum(lcp, np.roll(lcp, 1)) < suffixes.lengths
    leaves = np.flatnonzero((offsets == 0) & has_duplicates[segment_ids] & is_unmatched)
    lengths = np.append(lengths, suffixes.lengths[leaves])
    sizes = np.append(sizes, leaves * 0 + 1)
    indices = concat_ranges(
        np.append(candidate_indices[interval_starts], leaves), sizes
    )
    return Repeats(
        lengths_to_parent_indices(sizes),
        np.repeat(lengths, sizes),
        segment_ids[indices],
        offsets[indices],
    )


def _compute_lcp_array(suffixes: Segments) -> np.ndarray:
    """Return the LCP length between each sorted suffix and the next, or 0 for the last suffix."""
    mismatches = suffixes.rows[:-1] != suffixes.rows[1:]
    mismatches[:, -1] = True
    lcp = np.zeros(len(suffixes.rows), np.int64)
    min_lengths = np.minimum(suffixes.lengths[:-1], suffixes.lengths[1:])
    lcp[:-1] = np.minimum(mismatches.argmax(1), min_lengths)
    return lcp


def _iter_left_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start index and size of each left-diverse LCP interval."""
    stack = [(0, 0, _DIVERSE)]
    for i, (next_lcp, left_byte) in enumerate(zip(lcp, left_bytes)):
        lower_bound = i
        length, start, top_left_byte = stack[-1]
        while next_lcp < length:
            lower_bound = start
            left_byte = left_byte if left_byte == top_left_byte else _DIVERSE
            if left_byte == _DIVERSE:
                yield length, lower_bound, i - lower_bound + 1
            stack.pop()
            length, start, top_left_byte = stack[-1]
        if next_lcp > length:
            stack.append((next_lcp, lower_bound, left_byte))
        elif left_byte != top_left_byte:
            stack[-1] = (length, start, _DIVERSE)
