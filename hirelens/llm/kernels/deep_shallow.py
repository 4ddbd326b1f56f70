"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders the suffixes by their leading bytes. Groups still tied at the shallow depth have long common
prefixes, so each is sorted with a blind trie to avoid rescanning them. Groups too large for a trie continue with
quicksort until they are small enough. Each step processes all unsorted groups in one array operation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hirelens.llm.kernels.arrays import (
    lengths_to_offsets,
    sliding_uint64_view,
    lengths_to_row_indices,
    concat_ranges,
)

KEY_BYTES = 8
SHALLOW_DEPTH = 24
MAX_TRIE_SIZE = 32

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each contiguous bucket of `suffixes` (offsets into `data`) by their first `length` bytes.

    Returns the suffix array and a mask of the entries that match the previous entry in those bytes.
    """
    suffixes, is_duplicate = suffixes.copy(), np.zeros(len(suffixes), bool)
    key_view = sliding_uint64_view(data, ">").astype(np.uint64)
    rng = np.random.default_rng(0)
    starts = lengths_to_offsets(bucket_sizes)[:-1]
    sizes = bucket_sizes
    depths = np.zeros_like(bucket_sizes)
    deep_starts, deep_sizes = [], []
    while True:
        equal = (sizes > 1) & (depths >= length)
        is_duplicate[concat_ranges(starts[equal] + 1, sizes[equal] - 1)] = True
        unsorted = (sizes > 1) & ~equal
        deep = unsorted & (depths >= SHALLOW_DEPTH) & (sizes <= MAX_TRIE_SIZE)
        deep_starts.append(starts[deep])
        deep_sizes.append(sizes[deep])
        shallow = np.flatnonzero(unsorted & ~deep)
        if not len(shallow):
            break
        starts = starts[shallow]
        sizes = sizes[shallow]
        depths = depths[shallow]
        active, offsets = (
            suffixes[concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes)[:-1],
        )
        # Shift the last key back so it ends at `length`; the overlapping bytes are already equal within the group.
        keys = key_view[
            active + np.repeat(np.minimum(depths, length - KEY_BYTES), sizes)
        ]
        pivots = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(np.int64)], sizes
        )
        below, above = keys < pivots, keys > pivots
        n_below, n_above = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (below, above)
        )
        starts = np.concatenate([starts, starts + n_below, starts + sizes - n_above])
        sizes = np.concatenate([n_below, sizes - n_below - n_above, n_above])
        depths = np.concatenate([depths, depths + KEY_BYTES, depths])
        suffixes[concat_ranges(starts, sizes)] = active[
            np.argsort(above.view(np.int8) - below.view(np.int8), kind="stable")
        ]

    sizes = np.concatenate(deep_sizes)
    if len(sizes):
        indices = concat_ranges(np.concatenate(deep_starts), sizes)
        leaves = _BlindTries(
            sliding_window_view(data, length)[:, SHALLOW_DEPTH:][suffixes[indices]],
            sizes,
        ).leaves()
        order = np.argsort(leaves)
        suffixes[indices] = suffixes[indices[order]]
        is_duplicate[indices[1:]] = np.diff(leaves[order]) == 0
    return suffixes, is_duplicate


class _BlindTries:
    """One compacted binary trie per group of strings. Each node stores only the index of the bit it branches on.

    The node added by string `i` has its children in `links[2i]` and `links[2i + 1]`, and `~i` encodes that string's
    leaf. The first string of a group adds no node, so its first link is used as the root.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray):
        self._strings = strings
        self._groups = lengths_to_row_indices(sizes)
        starts = lengths_to_offsets(sizes)[:-1]
        self._roots = 2 * starts[self._groups]
        self._links = np.zeros(2 * len(strings), np.int64)
        self._branch_bits = np.zeros(len(strings), np.int64)
        self._links[2 * starts] = ~starts
        for rank in range(1, sizes.max()):
            self._insert(starts[sizes > rank] + rank)

    def _bit(self, string_ids: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self._strings[string_ids, bit_indices >> 3] >> (7 - (bit_indices & 7))
        ) & 1

    def _descend(
        self, string_ids: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow each string to a leaf or a node at or past its stop bit. Return the final links and path bits."""
        links = self._roots[string_ids]
        paths = np.zeros(len(string_ids), np.int64)
        active = np.arange(len(string_ids))
        shift = MAX_TRIE_SIZE
        while len(active):
            nodes = self._links[links[active]]
            can_descend = nodes >= 0
            if stop_bits is not None:
                can_descend &= self._branch_bits[nodes] < stop_bits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            shift = shift - 1
            branches = self._bit(string_ids[active], self._branch_bits[nodes])
            links[active] = 2 * nodes + branches
            paths[active] |= branches << shift
        return links, paths

    def _insert(self, string_ids: np.ndarray) -> None:
        """Insert at most one string per trie. Each is fully compared only with the leaf found by blind search."""
        diffs = (
            self._strings[string_ids]
            ^ self._strings[~self._links[self._descend(string_ids)[0]]]
        )
        byte_indices = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(string_ids)), byte_indices]
        is_new = first_diff != 0
        string_ids = string_ids[is_new]
        bits = (8 * byte_indices + _LEADING_ZEROS[first_diff])[is_new]
        links = self._descend(string_ids, bits)[0]
        branches = self._bit(string_ids, bits)
        self._branch_bits[string_ids] = bits
        self._links[2 * string_ids + branches] = ~string_ids
        self._links[2 * string_ids + 1 - branches] = self._links[links]
        self._links[links] = string_ids

    def leaves(self) -> np.ndarray:
        """Return a sort key per string that orders by group, then by leaf. Equal strings share a leaf."""
        return (
            self._groups << MAX_TRIE_SIZE
            | self._descend(np.arange(len(self._strings)))[1]
        )
