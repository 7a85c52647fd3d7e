"""Best-fit-decreasing bin packing over a histogram of sizes.

Items of the same size are interchangeable, and the best-fit bin for one remains the best fit for
the next until it is full. Items are therefore placed in runs, and the running time scales with
the number of distinct sizes and bins rather than the number of items.
"""

import random
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# The capacity search stops at a relative tolerance of 2 ** -_CAPACITY_BITS.
_CAPACITY_BITS = 14


class BinRun(NamedTuple):
    """Items ``first`` to ``last`` (1-based, by descending size) and their assigned bin."""

    first: int
    last: int
    bin: int


class Packing(NamedTuple):
    capacity: int
    bins: int
    runs: list[BinRun]


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys less than ``key`` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


class OpenBins:
    """Open bins ordered by free space, stored in a treap balanced by random priorities."""

    def __init__(self) -> None:
        self._root, self._random = None, random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge(
            _merge(left, _Node((free_space, bin_id), self._random.random())), right
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the bin with the least free space that fits ``size``, breaking ties by lowest ID."""
        node, best = self._root, None
        while node:
            node, best = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best)
            )
        if best:
            left, right = _split(self._root, best)
            self._root = _merge(left, _split(right, (best[0], best[1] + 1))[1])
        return best


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Packing:
    """Pack ``counts[size]`` items of each size. An item exceeding the capacity gets its own bin."""
    open_bins = OpenBins()
    runs = []
    num_bins = 0
    num_placed = 0
    for size in sorted(counts, reverse=True):
        end = num_placed + counts[size]
        while num_placed < end:
            free_space, bin_id = open_bins.take_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, bin_id + 1)
            run_length = min(end - num_placed, max(free_space // size, 1))
            if free_space > run_length * size:
                open_bins.add(free_space - run_length * size, bin_id)
            runs.append(BinRun(num_placed + 1, num_placed + run_length, bin_id))
            num_placed += run_length
    return Packing(capacity, num_bins, runs)


def _mean_bin_load(counts: Mapping[int, int], num_bins: int) -> int:
    """Return the mean load per bin, rounded up, excluding oversized items and their bins."""
    total_size = sum(size * count for size, count in counts.items())
    for size in sorted(counts, reverse=True):
        if size * num_bins <= total_size or counts[size] >= num_bins:
            break
        total_size = total_size - size * counts[size]
        num_bins = num_bins - counts[size]
    return max(-(-total_size // num_bins), 1)


def pack_into_bins(counts: Mapping[int, int], max_bins: int) -> Packing:
    """Find a packing with near-minimal capacity that uses at most ``max_bins`` bins."""
    mean_load = _mean_bin_load(counts, max_bins)
    step = tolerance = max(mean_load >> _CAPACITY_BITS, 1)
    lower_bound = mean_load - 1
    best = best_fit_decreasing(counts, mean_load)
    while best.bins > max_bins:
        lower_bound = best.capacity
        best = best_fit_decreasing(counts, best.capacity + step)
        step *= 2
    while best.capacity - lower_bound > tolerance:
        candidate = best_fit_decreasing(counts, (lower_bound + best.capacity) // 2)
        lower_bound, best = (
            (lower_bound, candidate)
            if candidate.bins <= max_bins
            else (candidate.capacity, best)
        )
    return best
