"""Elias-Fano encoding of an ascending sequence, using about 2 + log2(mean gap) bits per value.

The low bits of each value are bit-packed. The high bits are unary-coded in a bit vector, as the number of zeros before
the value's set bit. Cumulative popcounts per block let `select` locate that bit without decoding other values.
"""

import struct
from dataclasses import dataclass

import numpy as np

from hirelens.llm.kernels.arrays import lengths_to_offsets

_HEADER = struct.Struct("<IBI")
_BLOCK_BYTES = 32
_BYTE_POPCOUNT = np.array([value.bit_count() for value in range(256)], np.uint8)
_NTH_ONE_IN_BYTE = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1),
    axis=1,
    kind="stable",
)


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, sorted_values: np.ndarray) -> "EliasFano":
        values = sorted_values.astype(np.uint64)
        count = len(sorted_values)
        max_value = int(values[-1]) if count else 0
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.empty((count, low_width), np.uint8)
        for bit in range(low_width):
            low_bits[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        n_blocks = ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1
        high_bits = np.zeros(n_blocks * 8 * _BLOCK_BYTES, bool)
        high_bits[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        ] = True
        highs = np.packbits(high_bits).reshape(n_blocks, _BLOCK_BYTES)
        ones_before = lengths_to_offsets(
            _BYTE_POPCOUNT[highs].sum(axis=1, dtype=np.int64)
        )[:-1].astype("<u4")
        return cls(count, low_width, np.packbits(low_bits), highs, ones_before)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.count:
            raise IndexError(f"the sequence has {self.count} numbers")
        blocks = np.searchsorted(self.ones_before, indices, side="right") - 1
        ranks = indices - self.ones_before[blocks]
        popcounts = _BYTE_POPCOUNT[self.highs[blocks]]
        is_skipped = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
        byte = is_skipped.sum(axis=1)
        n_skipped = (popcounts * is_skipped).sum(axis=1, dtype=np.int64)
        position = (
            8 * (blocks * _BLOCK_BYTES + byte)
            + _NTH_ONE_IN_BYTE[self.highs[blocks, byte], ranks - n_skipped]
        )
        values = (position - indices).astype(np.uint64) << np.uint64(self.low_width)
        for bit in range(self.low_width):
            offsets = indices * self.low_width + bit
            values |= ((self.lows[offsets >> 3] >> (7 - (offsets & 7))) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def to_bytes(self) -> bytes:
        parts = (self.lows, self.highs, self.ones_before)
        return _HEADER.pack(self.count, self.low_width, len(self.highs)) + b"".join(
            part.tobytes() for part in parts
        )

    @classmethod
    def read(cls, stream) -> "EliasFano":
        count, low_width, n_blocks = _HEADER.unpack(stream.read(_HEADER.size))
        lows = np.frombuffer(stream.read(-(-count * low_width // 8)), np.uint8)
        highs = np.frombuffer(stream.read(n_blocks * _BLOCK_BYTES), np.uint8).reshape(
            n_blocks, _BLOCK_BYTES
        )
        return cls(
            count,
            low_width,
            lows,
            highs,
            np.frombuffer(stream.read(4 * n_blocks), "<u4", n_blocks),
        )
