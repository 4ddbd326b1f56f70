"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

The whole corpus is treated as one bin packing problem. Only the histogram of piece lengths (at most one count per
length) is collected and solved on the driver. The solution lists the bin slots for each length, and pieces are
assigned to their slots with a join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hirelens.frames import create_small_df
from hirelens.llm.corpus import prepare_texts
from hirelens.llm.encoding import Vocabulary
from hirelens.llm.kernels.arrays import binary_array, lengths_to_offsets, split_lengths
from hirelens.llm.kernels.bin_patterns import best_fit_decreasing, reduce_instance
from hirelens.llm.tasks import map_texts
from hirelens.session import shuffle_partitions
from hirelens.sources.scratch import materialize, tidy

SEQUENCE_TOKENS = 4096

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_bin long, first_bin long, first_offset long, fixed boolean"


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split those longer than `capacity` into full-length pieces plus a remainder.

    Returns `doc_id`, zero-based `piece`, `start` (offset in the document), `length` and `token_ids`. Null or empty
    text yields one piece containing only the end token. Rows with a null `doc_id` are dropped, rows are deduplicated
    by `doc_id` keeping the maximum `text`, and other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = vocabulary.encode(batch["text"])
        rows, starts, lengths = split_lengths(np.diff(offsets), capacity)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": (starts // capacity).astype(np.int32),
            "start": starts,
            "length": lengths,
            "token_ids": binary_array(token_ids, lengths_to_offsets(lengths)),
        }

    return map_texts(
        prepare_texts(documents),
        split_batch,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


@tidy
def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. `fixed` flags sequences fixed by the dominance reduction.

    Pieces are identified by (`doc_id`, `piece`), which also breaks ties between equal lengths. Existing columns with
    the added names are replaced and all others pass through. Raises ValueError if any `length` is null or not between
    1 and `capacity`.
    """
    spark = pieces.sparkSession
    salt = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark)))
    passthrough = pieces.drop("sequence_id", "offset", "fixed")
    pieces = materialize(
        passthrough.select(struct("*").alias("row"), "length", salt.alias("lane"))
    )
    salted_counts = materialize(
        pieces.groupBy("length", "lane").agg(count("*").alias("n_pieces"))
    )

    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, n_pieces in (
        salted_counts.groupBy(length_or_zero).sum("n_pieces").collect()
    ):
        counts[length] = n_pieces
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    # A single length can account for a third of all pieces, so salt the ranking window with `lane` to avoid skew.
    rank_offset = F.sum("n_pieces").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("n_pieces")
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = pieces.join(
        salted_counts.withColumn("before", rank_offset), ["length", "lane"]
    )
    ranked = ranked.withColumn("rank", col("before") + local_rank)
    assigned = ranked.join(broadcast(_plan_bin_slots(spark, counts)), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        "row.*",
        expr("first_bin + (rank - first_rank) DIV per_bin").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % per_bin * length").alias("offset"),
        "fixed",
    )


def _plan_bin_slots(spark: SparkSession, counts: np.ndarray) -> DataFrame:
    """Map each length's rank ranges to bins. A length adds at most four patterns, so capacity bounds the plan size."""
    fixed, remaining = reduce_instance(counts)
    slots = []
    next_rank = [0] * len(counts)
    first_bin = 0
    for index, pattern in enumerate(fixed + best_fit_decreasing(remaining)):
        offset = 0
        for length, per_bin in pattern.runs:
            rank_range = next_rank[length], next_rank[length] + per_bin * pattern.n_bins
            slots.append(
                (length, *rank_range, per_bin, first_bin, offset, index < len(fixed))
            )
            next_rank[length], offset = rank_range[1], offset + per_bin * length
        first_bin += pattern.n_bins
    schema = StructType.fromDDL(_SLOT_SCHEMA)
    return create_small_df(
        spark, [dict(zip(schema.names, slot)) for slot in slots], schema
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus per-piece `doc_ids` and `lengths` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
