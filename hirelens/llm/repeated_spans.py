"""Cross-document substring deduplication using a partitioned suffix array.

A *window* is the first `min_length` bytes of a suffix. Its *anchor* is a minimizer: the minimum hash over its
substrings of about half that length. Equal windows have equal anchors, so the suffix array can be built per anchor:

1. Compute each anchor's document frequency. A suffix whose anchor occurs in only one document cannot be a duplicate.
2. Shuffle the suffixes by anchor. Adjacent suffixes usually share one, so they are sent as a single text *excerpt*.
3. Run a deep-shallow suffix sort in each task. In each run of equal windows, mark all but the first document's as
   duplicates.
4. Shuffle the duplicate ranges back to their documents.

Two measures limit skew. Excerpts are deduplicated before the shuffle, so a passage found in a third of all documents
sends its task only one record per block. Windows with a hot anchor are distributed across all tasks by a hash of
their full content.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hirelens.frames import union_all
from hirelens.llm.blocks import (
    BLOCK_BYTES,
    BUNDLE_SCHEMA,
    DocumentBlocks,
    DocumentFrequencyCounter,
    materialize_exchange,
)
from hirelens.llm.corpus import prepare_texts
from hirelens.llm.kernels import arrays
from hirelens.llm.kernels.deep_shallow import KEY_BYTES, sort_suffixes

HOT_ANCHOR_MIN_DOCUMENTS = 20_000

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_SPAN_DTYPE = np.dtype(
    [("doc_id", np.int64), ("start", np.int32), ("n_windows", np.int32)]
)
_INVALID_UTF8_BYTE = 0xFF
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 17


def remove_repeated_spans(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded_from: int = HOT_ANCHOR_MIN_DOCUMENTS,
) -> DataFrame:
    """Remove every span of at least `min_length` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per document with its UTF-8 length `n_bytes`, the maximal removed `spans` (`start` inclusive,
    `end` exclusive) and the `kept` bytes, which may end mid-character. Spans are matched against the original input,
    never cross document boundaries, and are kept if they repeat only within the first document containing them.

    Among identical texts, the one with the smallest id is kept intact. Null text is treated as empty, and text
    shorter than `min_length` is unchanged. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored. `block_bytes` and `crowded_from` (the hot-anchor threshold) only affect partitioning.
    """
    if not KEY_BYTES <= min_length <= 400:
        raise ValueError(f"min_length must be from {KEY_BYTES} to 400")
    blocks = DocumentBlocks(prepare_texts(documents), block_bytes)
    kernels = _SpanDedupKernels(
        min_length, crowded_from, DocumentFrequencyCounter(blocks.post, tag=np.uint32)
    )
    shared_anchors = materialize_exchange(
        blocks.reduce(
            blocks.map(kernels.report_anchors, BUNDLE_SCHEMA), kernels.census.tally
        )
    )

    def find_duplicate_spans(pass_index: int) -> DataFrame:
        excerpts = blocks.map(
            partial(kernels.send_excerpts, pass_index), BUNDLE_SCHEMA, shared_anchors
        )
        return blocks.reduce(excerpts, kernels.find_repeats)

    # Each shuffle hop writes the excerpts to disk again, so split the anchors into `n_hops` passes to limit disk use.
    materialized_spans = [
        materialize_exchange(find_duplicate_spans(pass_index))
        for pass_index in range(1, blocks.post.n_hops)
    ]
    return blocks.map(
        kernels.cut_out,
        _RESULT_SCHEMA,
        union_all(find_duplicate_spans(0), *materialized_spans),
    )


@dataclass(frozen=True)
class _SpanDedupKernels:
    length: int
    crowded_from: int
    census: DocumentFrequencyCounter

    @property
    def _anchor_bytes(self) -> int:
        return 8 * max(1, self.length // 16)

    @property
    def _longest_run(self) -> int:
        return self.length - self._anchor_bytes + 1

    @property
    def _excerpt(self) -> np.dtype:
        """The excerpt record dtype. `content` holds the window count followed by the zero-padded text bytes."""
        content_field = ("content", np.uint8, (self._longest_run + self.length,))
        return np.dtype(
            [
                ("doc_id", np.int64),
                ("start", np.int32),
                ("bucket", np.uint16),
                ("is_copy", bool),
                content_field,
            ]
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        word_hashes = arrays.sliding_uint64_view(data) * arrays.ODD_MULTIPLIER
        word_hashes ^= word_hashes >> np.uint64(29)
        n_substrings = len(data) - self._anchor_bytes + 1
        hashes = word_hashes[:n_substrings]
        for offset in range(8, self._anchor_bytes, 8):
            hashes = (
                hashes * arrays.ODD_MULTIPLIER
                + word_hashes[offset : offset + n_substrings]
            )
        n_covered = 1
        while step := min(n_covered, self._longest_run - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        return hashes

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of same-anchor windows within a document."""
        n_windows = max(len(data) - self.length + 1, 0)
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_start = np.zeros(len(data) + 1, bool)
        anchors = [np.zeros(0, np.uint64)]
        is_start[offsets] = is_start[window_ends] = True
        for begin in range(0, n_windows, _HASH_BATCH_SIZE):
            overlap_start = max(begin - 1, 0)
            end = min(begin + _HASH_BATCH_SIZE, n_windows)
            batch_anchors = self._anchors(data[overlap_start : end + self.length - 1])
            is_start[overlap_start + 1 : end] |= batch_anchors[1:] != batch_anchors[:-1]
            anchors.append(batch_anchors[begin - overlap_start :][is_start[begin:end]])
        starts = np.flatnonzero(is_start[:n_windows])
        in_bounds = starts < np.repeat(
            window_ends, np.diff(np.searchsorted(starts, offsets))
        )
        return (
            starts[in_bounds],
            np.diff(starts, append=n_windows)[in_bounds],
            arrays.mix64(np.concatenate(anchors)[in_bounds]),
        )

    def report_anchors(self, block_id: int, documents: pa.Table) -> pa.Table:
        data, offsets = arrays.flatten_bytes(documents["text"])
        starts, _, anchors = self._runs(data, offsets)
        return self.census.report(block_id, anchors, np.searchsorted(starts, offsets))

    def send_excerpts(
        self,
        pass_index: int,
        block_id: int,
        documents: pa.Table,
        shared_anchors: pa.Table,
    ) -> pa.Table:
        data, offsets = arrays.flatten_bytes(documents["text"])
        starts, n_windows, anchors = self._runs(data, offsets)
        in_pass = (
            anchors.astype(np.uint32) >> 16
        ) % self.census.post.n_hops == pass_index
        starts = starts[in_pass]
        n_windows = n_windows[in_pass]
        anchors = anchors[in_pass]
        n_documents = self.census.look_up(shared_anchors, anchors)
        run_indices, offsets_in_run, n_windows = arrays.split_lengths(
            np.where(n_documents > 0, n_windows, 0), self._longest_run
        )
        starts = starts[run_indices] + offsets_in_run
        anchors = anchors[run_indices]
        excerpts = self._folded_excerpts(documents, starts, n_windows, anchors)

        is_hot = (n_documents[run_indices] >= self.crowded_from) & ~excerpts["is_copy"]
        window_starts = arrays.concat_ranges(starts[is_hot], n_windows[is_hot])
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in (*range(0, self.length - 8, 8), self.length - 8):
            hashes = arrays.mix64(
                hashes ^ arrays.sliding_uint64_view(data)[window_starts + offset]
            )
        window_excerpts = self._folded_excerpts(
            documents, window_starts, np.ones_like(window_starts), hashes
        )

        excerpts = np.concatenate([excerpts[~is_hot], window_excerpts])
        keys = np.append(anchors[~is_hot], hashes)
        # Known duplicates need no further matching. Only their positions are sent, in the block's one bundle to itself.
        targets = np.where(
            excerpts["is_copy"], block_id, self.census.post.target_of(keys)
        )
        return self.census.post.send(excerpts, targets, block_id)

    def _folded_excerpts(
        self,
        documents: pa.Table,
        starts: np.ndarray,
        n_windows: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        data, offsets = arrays.flatten_bytes(documents["text"])
        excerpts = np.empty(len(starts), self._excerpt)
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1
        excerpts["doc_id"], excerpts["start"] = (
            documents["doc_id"].to_numpy()[doc_indices],
            starts - offsets[doc_indices],
        )
        excerpts["bucket"], excerpts["content"][:, 0] = (
            keys.astype(np.uint16),
            n_windows,
        )
        width = excerpts["content"].shape[1] - 1
        masks = np.tri(self._longest_run + 1, width, self.length - 2, np.uint8)
        excerpts["content"][:, 1:] = (
            sliding_window_view(np.pad(data, (0, width)), width)[starts]
            * masks[n_windows]
        )
        excerpts["is_copy"] = _flag_duplicate_excerpts(excerpts)
        excerpts["content"][excerpts["is_copy"], 1:] = _INVALID_UTF8_BYTE
        return excerpts

    def find_repeats(self, target: int, bundles: pa.Table) -> pa.Table:
        excerpts, block_ids = self.census.post.receive(bundles, self._excerpt)
        is_duplicate = excerpts["is_copy"] | _flag_duplicate_excerpts(excerpts)
        spans = [_excerpts_to_spans(excerpts[is_duplicate])]
        targets = [block_ids[is_duplicate]]
        candidate_indices = np.flatnonzero(~is_duplicate)
        candidate_indices = candidate_indices[
            np.argsort(excerpts["bucket"][candidate_indices], kind="stable")
        ]
        bucket_offsets = arrays.run_offsets(excerpts["bucket"][candidate_indices])
        bucket_sizes = np.diff(
            arrays.lengths_to_offsets(excerpts["content"][candidate_indices, 0])[
                bucket_offsets
            ]
        )
        for begin, end in arrays.bounded_slices(bucket_sizes, _SORT_BATCH_SIZE):
            batch_indices = candidate_indices[
                bucket_offsets[begin] : bucket_offsets[end]
            ]
            excerpt_indices, batch_spans = self._repeated_windows(
                excerpts.take(batch_indices), bucket_sizes[begin:end]
            )
            spans.append(batch_spans)
            targets.append(block_ids[batch_indices[excerpt_indices]])
        return self.census.post.send(
            np.concatenate(spans), np.concatenate(targets), target
        )

    def _repeated_windows(
        self, excerpts: np.ndarray, bucket_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the excerpt index and span of each run of windows that also occur in an earlier document."""
        width = excerpts["content"].shape[1]
        n_windows = excerpts["content"][:, 0]
        data = excerpts["content"].flatten()
        suffixes = arrays.concat_ranges(np.arange(len(excerpts)) * width + 1, n_windows)
        suffix_array, equals_previous = sort_suffixes(
            data, suffixes, bucket_sizes, self.length
        )
        doc_ids = excerpts["doc_id"][suffix_array // width]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(~equals_previous))[
            np.cumsum(~equals_previous) - 1
        ]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffix_array[doc_ids > min_doc_ids]] = True
        edges = np.flatnonzero(np.diff(is_duplicate))
        excerpt_indices, offsets = np.divmod(edges[0::2], width)
        return excerpt_indices, _build_spans(
            excerpts["doc_id"][excerpt_indices],
            excerpts["start"][excerpt_indices] + offsets,
            edges[1::2] - edges[0::2],
        )

    def cut_out(self, _: int, documents: pa.Table, span_bundles: pa.Table) -> pa.Table:
        documents = documents.sort_by("doc_id")
        data, offsets = arrays.flatten_bytes(documents["text"])
        duplicates = self.census.post.receive(span_bundles, _SPAN_DTYPE)[0]
        # Pad each document by one position so that spans from adjacent documents are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        starts = (
            padded_offsets[
                np.searchsorted(documents["doc_id"].to_numpy(), duplicates["doc_id"])
            ]
            + duplicates["start"]
        )
        starts, ends = np.sort(starts), np.sort(
            starts + duplicates["n_windows"] + self.length - 1
        )
        is_gap = np.append(starts, padded_offsets[-1]) > np.append(-1, ends)
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_indices = arrays.lengths_to_row_indices(np.diff(span_offsets))
        boundaries = np.concatenate(
            [
                [0],
                np.stack([starts - doc_indices, ends - doc_indices], axis=1).ravel(),
                [len(data)],
            ]
        )
        is_kept = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[doc_indices], ends - padded_offsets[doc_indices]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.list_array(spans, span_offsets),
                "kept": arrays.binary_array(
                    data[is_kept],
                    offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def _flag_duplicate_excerpts(excerpts: np.ndarray) -> np.ndarray:
    """Return a mask of the excerpts that are byte-identical to one from a document with a smaller id."""
    contents = excerpts["content"]
    values = arrays.binary_array(
        contents.flatten(), np.arange(len(contents) + 1) * contents.shape[1]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    doc_ids = excerpts["doc_id"].copy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _build_spans(
    doc_ids: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(starts), _SPAN_DTYPE)
    spans["doc_id"], spans["start"], spans["n_windows"] = doc_ids, starts, n_windows
    return spans


def _excerpts_to_spans(excerpts: np.ndarray) -> np.ndarray:
    return _build_spans(
        excerpts["doc_id"], excerpts["start"], excerpts["content"][:, 0]
    )
