"""NumPy helpers for work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each integer. Different integers get different hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


class SpanHasher:
    """Hashes any stretch of a sequence of well-spread 64-bit values in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._rebase = np.uint64(pow(int(GOLDEN_GAMMA), -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = self._sums[ends] - self._sums[starts]
        return mix64(sums * self._powers[::-1][starts] * self._rebase)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of rows that are equal in all ``columns``."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(fresh)
    return starts, np.diff(starts, append=len(fresh))


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with the ascending positions that hold it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    starts, lengths = find_runs(ordered)
    for value, start, length in zip(
        ordered[starts].tolist(), starts.tolist(), lengths.tolist()
    ):
        yield value, order[start : start + length]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct value, by ascending value, and each element's index in those."""
    unique, inverse = np.unique(values, return_inverse=True)
    examples = np.empty(len(unique), np.int64)
    examples[inverse] = np.arange(len(values))
    return examples, inverse


def lookup_sorted(sorted_keys: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """The position of each probe among the keys, or -1."""
    if not len(sorted_keys):
        return np.full(len(probes), -1)
    places = np.minimum(sorted_keys.searchsorted(probes), len(sorted_keys) - 1)
    return np.where(sorted_keys[places] == probes, places, -1)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of linked nodes. ``roots`` names the smallest node of each node's set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (above := roots[roots])).any():
            roots[:] = above


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]
