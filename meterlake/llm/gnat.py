"""A geometric near-neighbour access tree (Brin, 1995) over the entries of a codebook.

Each node has a few well-separated split points, and every other entry is assigned to the subtree of
the nearest one. For each split point and each subtree, the node stores the range of distances
between them. By the triangle inequality, the distance from a query to one split point then bounds
its distance to every entry in each subtree.

The bounds require square roots, which are inexact in floating point. All bounds are rounded
outwards, and a subtree is pruned only if it is strictly farther than the current best entry.
Entries are compared by integer squared distance, so results match a brute-force scan, including
ties.
"""

from dataclasses import dataclass

import numpy as np

# Casting a 64-bit integer to a double and taking its square root has relative error < 2 ** -52.
_ROUNDING_MARGIN = 2.0**-48


def _sqrt_lower_bound(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances) * (1 - _ROUNDING_MARGIN)


def _sqrt_upper_bound(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances) * (1 + _ROUNDING_MARGIN)


def squared_distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    differences = points - entry
    return np.einsum("ij,ij->i", differences, differences)


@dataclass(frozen=True)
class _Node:
    """``low[i, j]`` and ``high[i, j]`` bound distances from split i to split j and its subtree."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    subtrees: list["_Node | None"]


def _build_tree(entries: np.ndarray, indices: np.ndarray, degree: int) -> _Node:
    """Build a tree over distinct entries, choosing split points by farthest-first traversal."""
    points = entries[indices]
    splits = []
    distance_rows = []
    for _ in range(min(degree, len(indices))):
        splits.append(np.min(distance_rows, axis=0).argmax() if distance_rows else 0)
        distance_rows.append(squared_distances(points, points[splits[-1]]))
    sq_distances = np.stack(distance_rows)
    masks = [sq_distances.argmin(axis=0) == split for split in range(len(splits))]
    subtree_indices = [np.setdiff1d(indices[mask], indices[splits]) for mask in masks]
    return _Node(
        splits=indices[splits],
        low=_sqrt_lower_bound(
            np.stack([sq_distances[:, mask].min(axis=1) for mask in masks], axis=1)
        ),
        high=_sqrt_upper_bound(
            np.stack([sq_distances[:, mask].max(axis=1) for mask in masks], axis=1)
        ),
        subtrees=[
            _build_tree(entries, subset, degree) if len(subset) else None
            for subset in subtree_indices
        ],
    )


class Gnat:
    """Exact nearest-neighbour index that traverses the tree for a batch of queries at once."""

    def __init__(self, entries: np.ndarray, degree: int = 4):
        self._entries = entries
        # Ties go to the lowest index, so only the first of any duplicate entries is needed.
        unique_indices = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        self._root = _build_tree(entries, unique_indices, degree)

    def __call__(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest entry index (lowest on ties) and squared distance."""
        nearest = np.zeros(len(queries), np.int64)
        best_sq = np.full(len(queries), np.iinfo(np.int64).max)

        def visit(node: _Node, active: np.ndarray) -> None:
            # Lower bound on the distance from each active query to any entry in each subtree.
            bounds = np.zeros((len(node.splits), len(active)))

            def find_unpruned_queries(subtree: int) -> np.ndarray:
                return np.flatnonzero(
                    bounds[subtree] <= _sqrt_upper_bound(best_sq[active])
                )

            for split, entry in enumerate(node.splits):
                unpruned = find_unpruned_queries(split)
                rows = active[unpruned]
                sq_distances = squared_distances(queries[rows], self._entries[entry])
                current_best = best_sq[rows]
                is_better = (sq_distances < current_best) | (
                    (sq_distances == current_best) & (entry < nearest[rows])
                )
                nearest[rows[is_better]], best_sq[rows[is_better]] = (
                    entry,
                    sq_distances[is_better],
                )
                inner_bound = node.low[split, :, None] - _sqrt_upper_bound(sq_distances)
                outer_bound = (
                    _sqrt_lower_bound(sq_distances) - node.high[split, :, None]
                )
                bounds[:, unpruned] = np.maximum(
                    bounds[:, unpruned], np.maximum(inner_bound, outer_bound)
                )
            for split, subtree in enumerate(node.subtrees):
                if subtree is not None and len(
                    unpruned := find_unpruned_queries(split)
                ):
                    visit(subtree, active[unpruned])

        visit(self._root, np.arange(len(queries)))
        return nearest, best_sq
