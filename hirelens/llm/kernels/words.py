"""Vectorized word tokenization and hashing that avoids allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from hirelens.llm.kernels.arrays import (
    ODD_MULTIPLIER,
    flatten_bytes,
    mix64,
    sliding_uint64_view,
)

_SPACE = ord(" ")
_LONG_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII `separators` to spaces and, if `fold_case` is set, A-Z to a-z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a batch of texts. `data` holds the original texts, each followed by a line feed."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> "Words":
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], ord("\n"))
        normalized = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(normalized != _SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            _hash_words(normalized, starts, ends),
            offsets + np.arange(len(offsets)),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    windows = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(
        lengths.astype(np.uint64) * ODD_MULTIPLIER
        ^ (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes
