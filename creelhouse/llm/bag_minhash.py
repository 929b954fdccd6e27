"""BagMinHash signatures of word shingles (Ertl, KDD 2018).

A shingle's weight is its occurrence count, so weights are discrete levels 1, 2, 3 and so on.
Each (shingle, level) pair has a Poisson process of rate 1, seeded only by that pair. A bag includes
the processes up to each shingle's weight; their points are assigned to random components, and the
signature keeps the earliest point of each. Two bags match in a component exactly when the earliest
point of their union belongs to both, with probability equal to their weighted Jaccard index.

To avoid visiting every level, levels form binary trees over 1, 2, 3-4, 5-8 and so on, where a node
is the merged process of its levels. One child inherits the node's first point and the other starts
after it, so subtrees above the weight or beyond the time horizon can be pruned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from creelhouse.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from creelhouse.llm.words import Words, non_spaces

# The low bits of a random draw select a component, and the remaining bits give a waiting time.
_CHOICE_BITS = np.uint64(20)


class ShingleBags:
    """The sorted multiset of shingle hashes for each text.

    Text is lower-cased and split on whitespace. A text with fewer than ``width`` words yields a
    single shingle of all its words, so blank texts match only each other.
    """

    def __init__(self, texts: Sequence[str], width: int) -> None:
        words = Words(texts, non_spaces)
        self.sizes = np.maximum(words.counts - width + 1, 1)
        self.offsets, self.owners = lengths_to_offsets(
            self.sizes
        ), lengths_to_parent_indices(self.sizes)
        starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], self.sizes)
        ends = starts + np.minimum(words.counts, width)[self.owners]
        self.shingles = SpanHasher(words.hashes())(starts, ends)
        for bag in self.each():
            bag.sort()

    def each(self) -> list[np.ndarray]:
        return np.split(self.shingles, self.offsets[1:-1])

    def numbered(self) -> np.ndarray:
        """Return shingles made unique by occurrence index, so bag overlap becomes set overlap."""
        occurrence_indices = concat_ranges(0, find_runs(self.owners, self.shingles)[1])
        return self.shingles + occurrence_indices.astype(np.uint64) * GOLDEN_GAMMA


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Return one signature row per bag, holding the time of the earliest point in each component.

    Points are drawn up to a time horizon by which most bags have filled every component. The
    remaining bags are retried with a larger horizon, so the result does not depend on it.
    """
    run_starts, weights = find_runs(bags.owners, bags.shingles)
    bag_ids = bags.owners[run_starts]
    shingles = bags.shingles[run_starts]
    signatures = np.full((len(bags.sizes), num_components), np.inf)
    horizons = num_components * (math.log(num_components) + 2.5) / bags.sizes
    while len(bag_ids):
        _draw_points(
            signatures,
            horizons,
            *_find_active_levels(bag_ids, shingles, weights, horizons),
        )
        unfinished = (signatures.max(1) > horizons)[bag_ids]
        bag_ids = bag_ids[unfinished]
        shingles = shingles[unfinished]
        weights = weights[unfinished]
        horizons = horizons * 1.5
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one row per bag, holding a hash of each LSH band of its signature."""
    # Round to single precision to hide last-digit differences in log() across processors.
    times = signatures.astype(np.float32).view(np.uint32).astype(np.uint64)
    component_hashes = mix64(
        times | np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
    )
    return (
        component_hashes.reshape(len(signatures), num_bands, -1).sum(2).view(np.int64)
    )


def _find_active_levels(
    bag_ids: np.ndarray, shingles: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the bag id, seed and first point of each level within the shingle weight and horizon.

    A tree node covers the levels in (``low``, ``high``] and is identified by ``low + high``.
    """
    tree_counts = np.frexp(weights - 1)[1] + 1
    shingle_idx = lengths_to_parent_indices(tree_counts)
    high = 1 << concat_ranges(0, tree_counts)
    low, times, is_delayed = high >> 1, 0.0, True
    levels = []
    while len(shingle_idx):
        seeds = mix64(
            shingles[shingle_idx] ^ (low + high).astype(np.uint64) * GOLDEN_GAMMA
        )
        times = times + is_delayed * _to_exponential(seeds) / (high - low)
        is_active = (low < weights[shingle_idx]) & (
            times <= horizons[bag_ids[shingle_idx]]
        )
        leaves = np.flatnonzero(is_active & (high - low == 1))
        levels.append((bag_ids[shingle_idx[leaves]], seeds[leaves], times[leaves]))

        to_split = np.flatnonzero(is_active & (high - low > 1))
        middle = (low[to_split] + high[to_split]) >> 1
        is_left_delayed = seeds[to_split] & np.uint64(1) == 1
        shingle_idx = np.tile(shingle_idx[to_split], 2)
        times = np.tile(times[to_split], 2)
        low = np.append(low[to_split], middle)
        high = np.append(middle, high[to_split])
        is_delayed = np.append(is_left_delayed, ~is_left_delayed)
    return [np.concatenate(column) for column in zip(*levels)]


def _draw_points(
    signatures: np.ndarray,
    horizons: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
) -> None:
    """Sample each level's process in growing batches past the horizon, updating ``signatures``."""
    num_components, num_drawn = signatures.shape[1], 0
    while len(seeds):
        batch_size = 1 + num_drawn // 4
        seed_offsets = (
            np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64) * GOLDEN_GAMMA
        )
        draws = mix64(seeds + seed_offsets[:, None])
        choices = (draws & (np.uint64(1) << _CHOICE_BITS) - np.uint64(1)) * np.uint64(
            num_components
        )
        flat_indices = bag_ids * num_components + (choices >> _CHOICE_BITS).view(
            np.int64
        )
        points = np.vstack([times, _to_exponential(draws)])
        for step in range(batch_size):
            points[step + 1] += points[step]
        np.minimum.at(signatures.reshape(-1), flat_indices.ravel(), points[:-1].ravel())
        active = np.flatnonzero(points[-1] <= horizons[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = points[-1][active]
        num_drawn += batch_size


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert random 64-bit draws to exponential variates with mean 1."""
    return -np.log(
        ((draws >> _CHOICE_BITS).view(np.int64) + 0.5) * 2.0 ** (int(_CHOICE_BITS) - 64)
    )
