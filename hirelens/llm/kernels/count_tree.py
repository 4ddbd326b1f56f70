"""An R-tree over count vectors that generates candidates for set similarity search (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented by its token count per group. The overlap of two sets is
at most the sum of the element-wise minimum of their vectors. Using the upper corner of a bounding box gives an upper
bound for every point in that box.
"""

from fractions import Fraction

import numpy as np

N_GROUPS = 256

_FANOUT = 16


def count_vector(tokens: np.ndarray) -> np.ndarray:
    return np.bincount((tokens % N_GROUPS).astype(np.int64), minlength=N_GROUPS).astype(
        np.int32
    )


def meets_jaccard_threshold(
    overlap: np.ndarray | int, total_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Return whether two sets with this overlap and sum of sizes have a Jaccard similarity of at least `threshold`."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


class CountTree:
    """A packed R-tree. Each node stores only what pruning needs: its upper corner and its min and max set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _sort_into_leaf_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [(points[self._order], sizes[self._order], sizes[self._order])]
        while len(self._levels[0][0]) > _FANOUT:
            corners, min_sizes, max_sizes = self._levels[0]
            starts = np.arange(0, len(corners), _FANOUT)
            size_range = np.minimum.reduceat(min_sizes, starts), np.maximum.reduceat(
                max_sizes, starts
            )
            self._levels.insert(0, (np.maximum.reduceat(corners, starts), *size_range))

    def candidates(
        self, point: np.ndarray, size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of points that may meet `threshold` for the query set, highest similarity bound first."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes, max_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            max_overlaps = np.minimum(
                np.minimum(corners[nodes], point).sum(axis=1), max_sizes[nodes]
            )
            total_sizes = size + min_sizes[nodes]
            is_candidate = meets_jaccard_threshold(max_overlaps, total_sizes, threshold)
            nodes = nodes[is_candidate]
        return self._order[
            nodes[
                np.argsort(-(max_overlaps / total_sizes)[is_candidate], kind="stable")
            ]
        ]


def _sort_into_leaf_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sort `indices` into leaf order by recursively splitting the widest dimension at node boundaries."""
    if len(indices) <= _FANOUT:
        return indices
    split_dim = np.ptp(coordinates[indices], axis=0).argmax()
    indices = indices[np.argsort(coordinates[indices, split_dim], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _sort_into_leaf_order(coordinates, indices[:split]),
            _sort_into_leaf_order(coordinates, indices[split:]),
        ]
    )
