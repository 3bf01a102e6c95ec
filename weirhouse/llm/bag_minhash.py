"""Bags (multisets) of word shingles, their BagMinHash signatures and exact intersection sizes.

A shingle's weight is its occurrence count. The weighted Jaccard similarity of two bags is the sum of
the element-wise minimum weights divided by the sum of the element-wise maximum weights.

The signature follows Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Each level
1, 2, ..., weight of a shingle is a Poisson process whose points are assigned to random slots, and each
slot keeps its earliest point. The earliest point in the union of two bags is equally likely to come from
any level, so the probability that they match in a slot equals their similarity.

Levels are not simulated individually. A range of levels is modelled as one process with a higher rate,
and is split only if it has a point early enough to affect the signature: one half inherits the point and
the other restarts from that time. The cost per shingle is therefore logarithmic in its weight.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from weirhouse.llm.words import (
    sizes_to_offsets,
    positions_in_runs,
    splitmix64,
    split_words,
    window_hashes,
)

# Shingles in more than this fraction of bags are counted by matrix multiplication; the rest are counted pairwise.
_DENSE_SHARE = 1 / 32
_DENSE_COLUMNS = 2048


class ShingleBags(NamedTuple):
    """Shingle hashes sorted within each bag, including duplicates. Bag ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the bag index of each shingle."""
        return np.repeat(np.arange(len(self.weights)), self.weights)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and weight of each distinct shingle in each bag."""
        is_run_start = np.ones(len(self.shingles) + 1, bool)
        is_run_start[1:-1] = self.shingles[1:] != self.shingles[:-1]
        is_run_start[self.bounds] = True
        offsets = np.flatnonzero(is_run_start)
        return offsets[:-1], np.diff(offsets)

    def levels(self) -> np.ndarray:
        """Hash each (shingle, occurrence index) pair, reducing bag intersection to set intersection."""
        return splitmix64(
            self.shingles + positions_in_runs(self.runs()[1]).view(np.uint64)
        )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build bags of lowercase ``width``-word shingles. A shorter text yields one shingle, or none if it has no words."""
    words = split_words(texts)
    padded = np.insert(words.folded_hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = words.bounds[:-1] + np.arange(len(sizes)) * (width - 1)
    bags = ShingleBags(
        window_hashes(padded, width)[
            np.repeat(starts, sizes) + positions_in_runs(sizes)
        ],
        sizes_to_offsets(sizes),
    )
    for bag in np.split(bags.shingles, bags.bounds[1:-1]):
        bag.sort()
    return bags


class _Processes(NamedTuple):
    """Poisson processes that each cover ``size`` levels, the first ``needed`` of which are within the shingle's weight."""

    bag: np.ndarray
    size: np.ndarray
    needed: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return self._make(field[indices] for field in self)

    def plus(self, *others: "_Processes") -> "_Processes":
        return self._make(map(np.concatenate, zip(self, *others)))


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return each bag's signature: the minimum arrival time per slot, reinterpreted as uint64."""
    min_times = np.full((len(bags.weights), num_slots), np.inf)
    # All slots are likely filled by this time, so later points can be skipped. If not, double it and retry.
    horizon = num_slots * (np.log(num_slots) + 3) / np.maximum(bags.weights, 1)
    roots = _init_root_processes(bags)
    while len(roots.bag):
        _record_points(_split_to_single_levels(roots, horizon), horizon, min_times)
        roots = roots.where((min_times.max(axis=1) > horizon)[roots.bag])
        horizon *= 2
    return min_times.view(np.uint64)


def _init_root_processes(bags: ShingleBags) -> _Processes:
    """Start a process at its first point for each level range (1, 2, 3-4, 5-8, ...) up to each shingle's weight."""
    starts, weights = bags.runs()
    range_counts = np.frexp(weights - 1)[1] + 1
    range_indices = positions_in_runs(range_counts)
    positions = np.repeat(starts, range_counts)
    level_offsets = (1 << range_indices) >> 1
    size = np.maximum(level_offsets, 1)
    state = splitmix64(bags.shingles[positions] + range_indices.view(np.uint64))
    return _Processes(
        bags.owners()[positions],
        size,
        np.repeat(weights, range_counts) - level_offsets,
        state,
        _exponential_wait_times(state) / size,
    )


def _split_to_single_levels(processes: _Processes, horizon: np.ndarray) -> _Processes:
    """Split processes with a point within the horizon into single levels, dropping levels above the shingle's weight."""
    levels = []
    while len(processes.bag):
        processes = processes.where(
            (processes.time <= horizon[processes.bag]) & (processes.needed > 0)
        )
        levels.append(processes.where(processes.size == 1))
        bag, size, needed, state, time = processes.where(processes.size > 1)
        half = size // 2
        draw, lower_state, upper_state = (
            splitmix64(state ^ np.uint64(stream << 60)) for stream in (1, 2, 3)
        )
        next_time = time + _exponential_wait_times(draw) / half
        in_lower_half = draw & np.uint64(1) == 0
        processes = _Processes(
            bag, half, needed, lower_state, np.where(in_lower_half, time, next_time)
        ).plus(
            _Processes(
                bag,
                half,
                needed - half,
                upper_state,
                np.where(in_lower_half, next_time, time),
            )
        )
    return _Processes.plus(*levels)


def _record_points(
    levels: _Processes, horizon: np.ndarray, min_times: np.ndarray
) -> None:
    """Advance each level to the horizon in batches of 1, 2, 4, ... points, updating ``min_times`` in place."""
    num_slots, batch_size = min_times.shape[1], 1
    while len(levels.bag):
        draws = splitmix64(
            levels.state
            + np.arange(batch_size, 2 * batch_size, dtype=np.uint64)[:, None]
        )
        times = np.cumsum(
            np.vstack([levels.time, _exponential_wait_times(draws)]), axis=0
        )
        flat_indices = levels.bag * num_slots + (
            splitmix64(draws) % np.uint64(num_slots)
        ).view(np.int64)
        np.minimum.at(min_times.reshape(-1), flat_indices.ravel(), times[:-1].ravel())
        levels = levels._replace(time=times[-1]).where(times[-1] <= horizon[levels.bag])
        batch_size *= 2


def _exponential_wait_times(draws: np.ndarray) -> np.ndarray:
    """Convert random 64-bit draws to exponential waiting times with mean 1."""
    return -np.log(((draws >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53)


def pairwise_intersection_sizes(bags: ShingleBags) -> np.ndarray:
    """Return the intersection size (sum of minimum weights) of each pair of bags. The diagonal is undefined."""
    num_bags = len(bags.weights)
    levels = bags.levels()
    order = np.argsort(levels)
    bag_ids = bags.owners()[order]
    levels = levels[order]
    doc_freqs = np.diff(
        np.flatnonzero(
            np.concatenate([[True], levels[1:] != levels[:-1], [True]])[
                : len(levels) + 1
            ]
        )
    )
    is_dense = doc_freqs > max(4, num_bags * _DENSE_SHARE)

    pair_counts = np.zeros(num_bags * num_bags, np.int64)
    remaining_in_run = (
        np.repeat(doc_freqs * ~is_dense, doc_freqs) - positions_in_runs(doc_freqs) - 1
    )
    positions = np.flatnonzero(remaining_in_run > 0)
    distance = 1
    while len(positions):
        np.add.at(
            pair_counts,
            bag_ids[positions] * num_bags + bag_ids[positions + distance],
            1,
        )
        positions = positions[remaining_in_run[positions] > distance]
        distance = distance + 1
    intersections = (
        pair_counts.reshape(num_bags, num_bags)
        + pair_counts.reshape(num_bags, num_bags).T
    )

    bag_ids = bag_ids[np.repeat(is_dense, doc_freqs)]
    doc_freqs = doc_freqs[is_dense]
    offsets = sizes_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), _DENSE_COLUMNS):
        sizes = doc_freqs[start : start + _DENSE_COLUMNS]
        incidence = np.zeros((len(sizes), num_bags), np.float32)
        incidence[
            np.repeat(np.arange(len(sizes)), sizes),
            bag_ids[offsets[start] : offsets[start + len(sizes)]],
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections
