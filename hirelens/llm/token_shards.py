"""Read and write a tokenised corpus as binary shards with Elias-Fano encoded document boundaries.

    shard-00000.ids    concatenated token ids, little-endian, 16-bit if the vocabulary allows
    shard-00000.idx    a header, document boundaries in the token array, and doc ids relative to the first
    manifest/          Parquet, one row per shard; written last, and the shards are uncommitted until it exists

Shards and their documents are sorted by ascending `doc_id`, so concatenating the `.ids` files gives the full corpus.
"""

import bisect
import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hirelens.llm.corpus import prepare_texts
from hirelens.llm.encoding import TOKEN_ID, Vocabulary
from hirelens.llm.kernels.arrays import binary_array, bounded_slices, lengths_to_offsets
from hirelens.llm.kernels.elias_fano import EliasFano
from hirelens.llm.tasks import map_batches, new_file, open_file, iter_text_slices
from hirelens.session import shuffle_partitions
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import tidy

_MAGIC = b"TOKEF\x00\x00\x01"
# Header fields: magic number, bytes per token id, first doc_id.
_HEADER = struct.Struct("<8sBq")
_MANIFEST_SCHEMA = "shard string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, index_bytes long"
_DOCUMENTS_PER_BATCH = 1 << 16
_TOKENS_PER_BATCH = 1 << 21


def write_token_shards(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, n_shards: int = 0
) -> DataFrame:
    """Tokenise the documents, write them as shards to the new directory `folder`, and return the manifest.

    Writes one shard per shuffle partition unless `n_shards` is given. Each task streams one shard and commits its
    files only once complete, and task retries are idempotent. Null or empty text is encoded as just the end token,
    and empty input produces an empty manifest. Rows with a null id are dropped, duplicate ids keep the maximum text,
    and other columns are ignored.
    """
    spark = documents.sparkSession
    fs_client = FileSystemClient(documents.sparkSession)
    partitioned_texts = prepare_texts(documents).repartitionByRange(
        n_shards or shuffle_partitions(spark), "doc_id"
    )
    fs_client.make_folder(folder)
    shards = _write_shards(
        partitioned_texts.sortWithinPartitions("doc_id"),
        fs_client.qualified(folder),
        vocabulary,
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col(
        "n_tokens"
    )
    shards.withColumn("first_token", token_offset).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _serialize_index(
    doc_ids: np.ndarray, boundaries: np.ndarray, id_bytes: int
) -> bytes:
    sequences = (
        EliasFano.of(boundaries),
        EliasFano.of((doc_ids - doc_ids[0]).view(np.uint64)),
    )
    return _HEADER.pack(_MAGIC, id_bytes, doc_ids[0]) + b"".join(
        sequence.to_bytes() for sequence in sequences
    )


@tidy
def _write_shards(texts: DataFrame, folder: str, vocabulary: Vocabulary) -> DataFrame:
    id_bytes = 2 if vocabulary.largest_id() < 1 << 16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_slices = iter_text_slices(batches)
        if (first_slice := next(text_slices, None)) is None:
            return
        shard_name = f"shard-{TaskContext.get().partitionId():05d}"
        doc_ids = []
        lengths = []
        with new_file(f"{folder}/{shard_name}.ids") as stream:
            for text_slice in itertools.chain([first_slice], text_slices):
                token_ids, offsets = vocabulary.encode(text_slice["text"])
                stream.write(token_ids.astype(f"<u{id_bytes}"))
                doc_ids.append(text_slice["doc_id"].to_numpy().copy())
                lengths.append(np.diff(offsets))
        doc_ids = np.concatenate(doc_ids)
        boundaries = lengths_to_offsets(np.concatenate(lengths))
        index = _serialize_index(doc_ids, boundaries, id_bytes)
        with new_file(f"{folder}/{shard_name}.idx") as stream:
            stream.write(index)
        yield pa.record_batch(
            {
                "shard": [shard_name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_documents": [len(doc_ids)],
                "n_tokens": boundaries[-1:],
                "index_bytes": [len(index)],
            }
        )

    return map_batches(texts, write_shard, _MANIFEST_SCHEMA)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: `doc_id`, its corpus-wide token offset `start`, `n_tokens` and `token_ids`."""
    manifest, folder = spark.read.parquet(f"{folder}/manifest"), FileSystemClient(
        spark
    ).qualified(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            yield from Shard(f"{folder}/{row['shard']}").scan(row["first_token"])

    shards = manifest.select("shard", "first_token").repartition(
        max(manifest.count(), 1)
    )
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class Shard:
    """Reader for one shard, given its path with a URI scheme and no extension. Only the index is held in memory."""

    def __init__(self, path: str):
        self._path = path
        with open_file(f"{path}.idx") as stream:
            magic, self._id_bytes, self._first_doc_id = _HEADER.unpack(
                stream.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{path}.idx is not the index of a token shard")
            self._boundaries = EliasFano.read(stream)
            self._doc_ids = EliasFano.read(stream)

    def _ids(self, begin: int, end: int) -> np.ndarray:
        with open_file(f"{self._path}.ids") as stream:
            data = stream.read_at(
                (end - begin) * self._id_bytes, begin * self._id_bytes
            )
        if len(data) != (end - begin) * self._id_bytes:
            raise ValueError(f"{self._path}.ids is shorter than its index says")
        return np.frombuffer(data, f"<u{self._id_bytes}").astype(TOKEN_ID)

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids using a single read."""
        doc_index = bisect.bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        if (
            doc_index == len(self._doc_ids)
            or self._doc_ids[doc_index] != doc_id - self._first_doc_id
        ):
            raise KeyError(doc_id)
        return self._ids(self._boundaries[doc_index], self._boundaries[doc_index + 1])

    def scan(self, token_offset: int) -> Iterator[pa.RecordBatch]:
        for batch_start in range(0, len(self._doc_ids), _DOCUMENTS_PER_BATCH):
            indices = np.arange(
                batch_start,
                min(batch_start + _DOCUMENTS_PER_BATCH, len(self._doc_ids)) + 1,
            )
            boundaries = self._boundaries.select(indices).astype(np.int64)
            doc_ids = (
                self._doc_ids.select(indices[:-1]).view(np.int64) + self._first_doc_id
            )
            for begin, end in bounded_slices(np.diff(boundaries), _TOKENS_PER_BATCH):
                offsets = boundaries[begin : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[begin:end],
                        "start": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": binary_array(
                            self._ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
