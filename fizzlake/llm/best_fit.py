"""Best-fit-decreasing bin packing within a single task.

Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Open bins are indexed by
free space, and a segment tree over the free-space values finds the best fit in O(log capacity)
time, regardless of the number of bins.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np


class Packing(NamedTuple):
    """A packing result: each item's bin and offset within it, and each bin's total load."""

    bins: np.ndarray
    offsets: np.ndarray
    loads: np.ndarray


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> Packing:
    """Assign each item to the fullest bin it fits in, longest first, with ties in input order."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Lengths must be between 0 and the capacity of {capacity}")
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    loads: list[int] = []
    open_bins = _OpenBins(capacity)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id = open_bins.take_tightest(length)
        if bin_id is None:
            bin_id = len(loads)
            loads.append(0)
        bins[item], offsets[item] = bin_id, loads[bin_id]
        loads[bin_id] += length
        open_bins.put(bin_id, capacity - loads[bin_id])
    return Packing(bins, offsets, np.array(loads, np.int64))


class _OpenBins:
    """Max segment tree of open bins. Leaf r holds r if a bin has exactly r free space, else -1."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [-1] * (2 * self._leaves)
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins_by_room[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> int | None:
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        if len(self._bins_by_room[free_space]) == 1:
            self._set_leaf(free_space, -1)
        return self._bins_by_room[free_space].pop()

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])
