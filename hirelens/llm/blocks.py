"""Partition documents into blocks of bounded size, and shuffle many small records between the blocks.

A corpus has one shingle or field per word. One Spark row for each would cost several times the text size, so each
block packs all records for the same target into one row, a *bundle*. Spark shuffles and groups the bundles.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, pmod, xxhash64

from hirelens.llm.kernels.arrays import (
    find_sorted_indices,
    run_offsets,
    sorted_unique_per_row,
)
from hirelens.llm.tasks import ship_library
from hirelens.session import default_settings, shuffle_partitions
from hirelens.sources.scratch import LOW_FOOTPRINT_SETTINGS, materialize

BLOCK_BYTES = 4 << 20
MOST_DIRECT_BLOCKS = 1_024
BUNDLE_SCHEMA = "target int, source int, n_records int, width int, payload binary"

_MAX_BLOCKS_PER_TASK = 16
_COMPRESSION_THRESHOLD = 256
_MAX_NUMERIC_RECORD_BYTES = 24
_LANE_DTYPE = np.dtype(np.uint16)


def _count_byte_planes(width: int) -> int:
    # Small numeric records compress best split into byte planes: all first bytes, then all second bytes, and so on.
    return width if width <= _MAX_NUMERIC_RECORD_BYTES else 1


def _pack_bundles(
    records: np.ndarray, lanes: np.ndarray, targets: np.ndarray, source: int
) -> pa.Table:
    """Pack records into one `BUNDLE_SCHEMA` row per target. Each record is a row of bytes; its lane is appended."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    records = np.hstack(
        [records, lanes.astype(_LANE_DTYPE)[:, None].view(np.uint8)]
    ).take(order, axis=0)
    offsets = run_offsets(targets[order])
    width = records.shape[1]
    codec = pa.Codec("zstd", 1)
    payloads = []
    for start, end in itertools.pairwise(offsets.tolist()):
        raw = records[start:end].reshape(-1, _count_byte_planes(width)).tobytes("F")
        payloads.append(
            codec.compress(raw, asbytes=True)
            if len(raw) >= _COMPRESSION_THRESHOLD
            else raw
        )
    return pa.table(
        {
            "target": targets[order[offsets[:-1]]].astype(np.int32),
            "source": np.full(len(payloads), source, np.int32),
            "n_records": np.diff(offsets).astype(np.int32),
            "width": np.full(len(payloads), width, np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_bundles(
    bundles: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack bundles and return their records, along with each record's lane and source."""
    counts = bundles["n_records"].to_numpy()
    codec = pa.Codec("zstd")
    data = bytearray()
    for count, payload in zip(counts.tolist(), bundles["payload"].to_pylist()):
        raw = (
            codec.decompress(payload, count * width)
            if count * width >= _COMPRESSION_THRESHOLD
            else payload
        )
        data += (
            np.frombuffer(raw, np.uint8)
            .reshape(_count_byte_planes(width), -1)
            .tobytes("F")
        )
    records, lanes = np.hsplit(
        np.frombuffer(data, np.uint8).reshape(-1, width), [-_LANE_DTYPE.itemsize]
    )
    return (
        records,
        lanes.view(_LANE_DTYPE)[:, 0].astype(np.int32),
        np.repeat(bundles["source"].to_numpy(), counts),
    )


@dataclass(frozen=True)
class BlockRouter:
    """Route records between blocks in one or two shuffles.

    With many blocks, each pair exchanges little data, so blocks are placed in groups of `stride`, about the square
    root of the block count. A bundle targets a whole group, and a second shuffle regroups the records for each pair
    of groups. This keeps bundles large at any corpus size. A record's *lane* is its block's index within the group.
    """

    n_blocks: int
    stride: int

    @property
    def n_hops(self) -> int:
        return 1 if self.stride == 1 else 2

    def target_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)).astype(np.uint32) % np.uint32(self.n_blocks)

    def send(self, records: np.ndarray, targets: np.ndarray, source: int) -> pa.Table:
        groups, lanes = np.divmod(targets, self.stride)
        return _pack_bundles(
            records.view(np.uint8).reshape(-1, records.itemsize), lanes, groups, source
        )

    def relay(self, bundles: pa.Table) -> pa.Table:
        records, lanes, sources = _unpack_bundles(bundles, bundles["width"][0].as_py())
        targets = bundles["target"][0].as_py() * self.stride + lanes
        return _pack_bundles(
            records, sources % self.stride, targets, sources[0] // self.stride
        )

    def receive(
        self, bundles: pa.Table, record_dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's incoming records and the source block of each."""
        records, lanes, groups = _unpack_bundles(
            bundles, record_dtype.itemsize + _LANE_DTYPE.itemsize
        )
        return (
            np.ascontiguousarray(records).view(record_dtype)[:, 0],
            groups * self.stride + lanes,
        )


class DocumentBlocks:
    """Unique documents hash-partitioned by id, with the block count set by data size. Tasks load one block at a time.

    Block assignment is deterministic, so a block can send a request in one stage and use the response in a later
    one, and any failed task can be retried. The texts are shuffled once per query.
    """

    def __init__(self, texts_df: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = texts_df.sparkSession
        ship_library(spark)
        n_bytes = texts_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
        n_blocks = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_bytes / block_bytes)
        )
        self.post = BlockRouter(
            n_blocks,
            1 if n_blocks <= MOST_DIRECT_BLOCKS else math.isqrt(n_blocks - 1) + 1,
        )
        self._n_tasks = math.ceil(
            n_blocks
            / min(max(n_blocks // shuffle_partitions(spark), 1), _MAX_BLOCKS_PER_TASK)
        )
        block = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
        self._texts = self._dealt(
            texts_df.select(block.alias("block"), "doc_id", "text"), "block"
        )

    def _dealt(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self._n_tasks, partition_col).groupBy(partition_col)

    def _delivered(self, bundles_df: DataFrame) -> GroupedData:
        if (router := self.post).n_hops > 1:
            route = expr(f"int(target * {router.stride} + source DIV {router.stride})")
            route_groups = self._dealt(bundles_df.withColumn("route", route), "route")
            bundles_df = route_groups.applyInArrow(
                lambda bundles: router.relay(bundles), BUNDLE_SCHEMA
            )
        return self._dealt(bundles_df, "target")

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        bundles_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func(block, documents)` per block. If `bundles_df` is given, also pass the block's bundles."""
        if bundles_df is None:
            return self._texts.applyInArrow(
                lambda key, texts: func(key[0].as_py(), texts), schema
            )
        cogrouped = self._texts.cogroup(self._delivered(bundles_df))
        return cogrouped.applyInArrow(
            lambda key, texts, bundles: func(key[0].as_py(), texts, bundles), schema
        )

    def reduce(
        self, bundles_df: DataFrame, func: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        """Group bundles by target and return the bundles emitted by `func(target, bundles)`."""
        return self._delivered(bundles_df).applyInArrow(
            lambda key, bundles: func(key[0].as_py(), bundles), BUNDLE_SCHEMA
        )


def materialize_exchange(responses_df: DataFrame) -> DataFrame:
    """Materialise an exchange's responses, which are smaller than its requests, and free the upstream shuffle files.

    This frees disk space for the next exchange and avoids recomputing this one if an executor is lost.
    """
    with default_settings(responses_df.sparkSession, LOW_FOOTPRINT_SETTINGS):
        return materialize(responses_df)


@dataclass(frozen=True)
class DocumentFrequencyCounter:
    """Count the document frequency of 64-bit keys in three steps: `report` (map), `tally` (reduce) and `look_up`.

    Each block pre-aggregates to one record per key, so even a key that occurs in every document causes no skew.
    Setting `tag` to uint32 halves the size of each shuffled key. About one key in 4,000 then collides with another,
    so counts may be overestimated, but are never underestimated and are consistent across blocks.
    """

    post: BlockRouter
    min_documents: int = 2
    tag: type = np.uint64

    @property
    def _record(self) -> np.dtype:
        return np.dtype([("tag", self.tag), ("n_documents", np.int64)])

    def _as_sent(self, tags: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (
            tags
            if self.tag is np.uint64
            else targets.astype(np.uint64) << np.uint64(32) | tags.astype(np.uint32)
        )

    def report(
        self, block: int, keys: np.ndarray, document_offsets: np.ndarray
    ) -> pa.Table:
        keys = np.sort(sorted_unique_per_row(keys, document_offsets)[0])
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        records = np.empty(len(offsets) - 1, self._record)
        records["tag"], records["n_documents"] = keys.astype(self.tag), np.diff(offsets)
        return self.post.send(records, self.post.target_of(keys), block)

    def tally(self, target: int, partial_counts: pa.Table) -> pa.Table:
        records, source_blocks = self.post.receive(partial_counts, self._record)
        order = np.argsort(records["tag"])
        records = records.take(order)
        offsets = run_offsets(records["tag"])
        records["n_documents"] = np.repeat(
            np.add.reduceat(records["n_documents"], offsets[:-1]), np.diff(offsets)
        )
        frequent_indices = np.flatnonzero(records["n_documents"] >= self.min_documents)
        return self.post.send(
            records.take(frequent_indices),
            source_blocks[order[frequent_indices]],
            target,
        )

    def look_up(self, total_counts: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return each key's document frequency, or 0 if it is below `min_documents`."""
        records, targets = self.post.receive(total_counts, self._record)
        frequent_keys = self._as_sent(records["tag"], targets)
        order = np.argsort(frequent_keys)
        indices = find_sorted_indices(
            frequent_keys[order], self._as_sent(keys, self.post.target_of(keys))
        )
        return np.append(records["n_documents"][order], 0)[indices]
