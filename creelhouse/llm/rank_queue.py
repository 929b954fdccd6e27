"""A priority queue over merge ranks, with one bucket per rank indexed by a hierarchical bitmap."""

from __future__ import annotations

import numpy as np

from creelhouse.llm.arrays import group_indices_by_value

_WORD_SHIFT, _WORD_MASK = 6, 63


class RankQueue:
    """A bucket queue of positions, keyed by rank.

    The lowest level has a bit set for each non-empty bucket, and every level above has a bit set
    for each non-zero 64-bit word below. Finding the lowest rank takes one find-first-set per level.
    """

    def __init__(self, size: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + _WORD_MASK) >> _WORD_SHIFT
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping negative ranks."""
        has_rank = ranks >= 0
        positions = positions[has_rank]
        for rank, indices in group_indices_by_value(ranks[has_rank]):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[indices])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions, in no particular order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank << _WORD_SHIFT | (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            level[index >> _WORD_SHIFT] |= 1 << (index & _WORD_MASK)
            index >>= _WORD_SHIFT

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            level[index >> _WORD_SHIFT] ^= 1 << (index & _WORD_MASK)
            index >>= _WORD_SHIFT
            if level[index]:
                return
