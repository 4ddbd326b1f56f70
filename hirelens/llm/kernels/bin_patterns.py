"""Bin packing over a length histogram, whose size depends on the bin capacity rather than the number of items.

The Martello-Toth reduction (1990) first fixes bins that are guaranteed to appear in some optimal packing. Best-fit
decreasing packs the remaining items. Both steps process equal-length items and identical bins in bulk.
"""

import bisect
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of `n_bins` identical bins, each holding the (length, item count) pairs in `runs`."""

    runs: tuple[tuple[int, int], ...]
    n_bins: int


def find_dominant_items(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return the lengths of a dominant set of up to two items for `free_space`, or None if dominance is unproven.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of one item of A. Swapping them
    then turns any packing that uses B into one that uses A, without adding bins.
    """
    if free_space and counts[free_space]:
        return [free_space]
    candidates = np.repeat(
        np.arange(free_space + 1), np.minimum(counts[: free_space + 1], 3)
    )
    max_items = np.count_nonzero(np.cumsum(candidates[:3]) <= free_space)
    if max_items <= 1:
        return candidates[-1:].tolist()
    if max_items > 2:
        return None
    largest = int(candidates[-1])
    indices = np.arange(len(candidates))
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"), indices
        )
        - 1
    )
    if largest >= (candidates + candidates[pair_indices])[pair_indices >= 0].max():
        return [largest]
    if (
        pair_indices[-1] >= 0
        and candidates[pair_indices[-1]] == candidates[pair_indices.max()]
    ):
        return [largest, int(candidates[pair_indices[-1]])]
    return None


def reduce_instance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return the bins fixed by dominance and the remaining counts. `counts` is indexed by length, up to capacity."""
    counts, capacity, fixed, prev_n_fixed = counts.copy(), len(counts) - 1, [], -1
    while len(fixed) > prev_n_fixed:
        prev_n_fixed = len(fixed)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                dominant_items = find_dominant_items(counts, capacity - length)
                counts[length] += 1
                if dominant_items is None:
                    break
                # Removing items only removes alternatives, so the set stays dominant until its items run out.
                runs = tuple(Counter([length, *dominant_items]).items())
                n_bins = min(
                    int(counts[item_length]) // n_items for item_length, n_items in runs
                )
                for item_length, n_items in runs:
                    counts[item_length] -= n_bins * n_items
                fixed.append(BinPattern(runs, n_bins))
    return fixed, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    capacity = len(counts) - 1
    by_space = [(capacity, BinPattern((), int(counts.sum())))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            space, pattern = by_space.pop(bisect.bisect_left(by_space, (length,)))
            per_bin = min(space // length, remaining)
            n_bins = min(pattern.n_bins, remaining // per_bin)
            remaining -= n_bins * per_bin
            bisect.insort(
                by_space,
                (
                    space - per_bin * length,
                    BinPattern((*pattern.runs, (length, per_bin)), n_bins),
                ),
            )
            if n_bins < pattern.n_bins:
                bisect.insort(
                    by_space, (space, BinPattern(pattern.runs, pattern.n_bins - n_bins))
                )
    return [pattern for _, pattern in by_space if pattern.runs]
