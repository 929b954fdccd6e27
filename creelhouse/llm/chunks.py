"""Documents packed into byte chunks, and the anchors used to partition their sliding windows.

A window's anchor is the minimum hash of its shorter, fixed-length substrings (a minimizer; Roberts
et al., 2004). Identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from creelhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)

# Number of windows hashed per batch, sized to fit in the CPU cache.
_STRIDE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor within a document."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    document: np.ndarray

    def take(self, selection: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(column[selection] for column in self))

    def split(self, max_windows: np.ndarray) -> AnchorRuns:
        """Split each run ``i`` into sub-runs of at most ``max_windows[i]`` windows."""
        split_counts = -(-self.windows // max_windows)
        run_indices = lengths_to_parent_indices(split_counts)
        sub_runs = self.take(run_indices)
        offsets = concat_ranges(0, split_counts) * max_windows[run_indices]
        run_lengths = np.minimum(sub_runs.windows - offsets, max_windows[run_indices])
        return sub_runs._replace(start=sub_runs.start + offsets, windows=run_lengths)


class Chunk(NamedTuple):
    """Whole documents concatenated into a single byte buffer."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def stretches(self, window_size: int) -> AnchorRuns:
        """Return the anchor runs of all ``window_size``-byte windows contained in one document."""
        num_windows = max(len(self.data) - window_size + 1, 0)
        in_document = np.ones(num_windows, bool)
        tail_lengths = np.minimum(np.diff(self.offsets), window_size - 1)
        invalid_starts = concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)
        in_document[invalid_starts[invalid_starts < num_windows]] = False

        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for offset in range(0, num_windows, _STRIDE):
            anchors = _compute_anchors(
                self.data[offset : offset + _STRIDE + window_size - 1], window_size
            )
            starts, run_lengths = find_runs(
                anchors, in_document[offset : offset + _STRIDE]
            )
            is_valid = in_document[offset + starts]
            parts.append(
                (
                    mix64(anchors[starts[is_valid]]),
                    offset + starts[is_valid],
                    run_lengths[is_valid],
                )
            )
        anchors, starts, run_lengths = (
            np.concatenate(column) for column in zip(*parts)
        )
        doc_indices = lengths_to_parent_indices(
            np.diff(starts.searchsorted(self.offsets))
        )
        return AnchorRuns(anchors, starts, run_lengths, doc_indices)

    def window_hashes(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        words = _read_machine_words(self.data, window_size)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in _word_offsets(window_size):
            hashes = mix64(hashes + words[starts + offset])
        return hashes


def anchor_length(window_size: int) -> int:
    """Return an anchor length that keeps chance matches rare but lets many windows share one."""
    return max(window_size * 13 // 20, 1)


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    length = anchor_length(window_size)
    words = _read_machine_words(data, length).astype(np.uint64) * GOLDEN_GAMMA
    words ^= words >> np.uint64(29)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in _word_offsets(length):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    span = 1
    while step := min(span, window_size - length + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _word_size(length: int) -> int:
    return min(8, 1 << length.bit_length() - 1)


def _read_machine_words(data: np.ndarray, length: int) -> np.ndarray:
    """Read the widest machine word that fits in ``length`` bytes at every byte offset."""
    size = _word_size(length)
    return np.ndarray(max(len(data) - size + 1, 0), f"<u{size}", data, strides=(1,))


def _word_offsets(length: int) -> list[int]:
    size = _word_size(length)
    return [*range(0, length - size, size), length - size]
