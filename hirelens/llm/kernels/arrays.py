"""Operations on ragged arrays, represented as flat values and row offsets."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_lengths(
    lengths: np.ndarray, max_length: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each length into chunks of `max_length` plus a remainder. Return each chunk's row, offset and length."""
    max_length = np.broadcast_to(max_length, lengths.shape)
    n_chunks = -(-lengths // max_length)
    row_indices = lengths_to_row_indices(n_chunks)
    offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_length[row_indices]
    return (
        row_indices,
        offsets,
        np.minimum(lengths[row_indices] - offsets, max_length[row_indices]),
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with updated offsets."""
    values = values.copy()
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return values[boundaries[:-1]], np.searchsorted(boundaries, offsets)


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending array `sorted_values`, or -1 if absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Batch consecutive rows into (start, end) slices that fit `target_size`, excluding each slice's last row."""
    return itertools.pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    )


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of the overlapping uint64 values starting at each byte offset."""
    return np.ndarray((max(len(data) - 7, 0),), f"{byte_order}u8", data, strides=(1,))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a single Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
