"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

    directory/    one row per slot (a key's leading bits), mapping it to a bucket and its owner partition
    buckets/      one file per owner, sorted by key: each document's collision chain position and one copy of each text

The directory doubles until no bucket exceeds capacity, and only overflowing buckets split. Each partition owns a range
of whole buckets. Texts with the same key are chained and compared byte for byte, so hash collisions never merge
distinct texts. Implemented entirely with DataFrame operations.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from hirelens.llm.corpus import prepare_texts, exclude_documents
from hirelens.scale.hot_groups import salted_lookup_join, salt_bucket_count
from hirelens.session import default_settings, shuffle_partitions
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import (
    LOW_FOOTPRINT_SETTINGS,
    materialize,
    materialize_with_count,
    release,
    create_scratch_dir,
)

KEY_BITS = 62
# The directory is broadcast, so cap it at about a million slots. At this depth, buckets grow instead of splitting.
MAX_DEPTH = 20

_MIN_BUCKET_CAPACITY = 16
_HOT_KEY_MIN_COPIES = 64


def _content_hash_key(hash_bits: int) -> Column:
    return shiftleft(
        shiftrightunsigned(xxhash64("content"), 64 - hash_bits), KEY_BITS - hash_bits
    )


def _with_hash_key(documents: DataFrame, hash_bits: int) -> DataFrame:
    contents = prepare_texts(documents).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    return contents.withColumn("key", _content_hash_key(hash_bits))


class HashIndex:
    """A hash index stored in `folder`. Lowering `hash_bits` lengthens collision chains without changing results."""

    def __init__(self, spark: SparkSession, folder: str):
        self.directory = spark.read.parquet(f"{folder}/directory")
        self.buckets = spark.read.parquet(f"{folder}/buckets")

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str,
        bucket_keys: int | None = None,
        hash_bits: int = KEY_BITS,
    ) -> "HashIndex":
        """Build an index of the documents in `folder`, which must not already contain one.

        `bucket_keys` is the bucket capacity in distinct keys; the default gives each partition several buckets.
        Texts are compared byte for byte, with null treated as empty. Rows with a null id are dropped, duplicate ids
        resolve to the maximum text, and other columns are ignored.
        """
        spark = documents.sparkSession
        hashed_docs = _with_hash_key(documents, hash_bits)
        with default_settings(spark, LOW_FOOTPRINT_SETTINGS):
            key_counts, n_keys = materialize_with_count(
                hashed_docs.groupBy("key").agg(count("*").alias("n_rows"))
            )
            capacity = bucket_keys or max(
                _MIN_BUCKET_CAPACITY, math.ceil(n_keys / salt_bucket_count(spark))
            )
            directory, depth = _build_bucket_directory(key_counts, capacity)
            frequent_keys = key_counts.filter(
                col("n_rows") >= _HOT_KEY_MIN_COPIES
            ).orderBy(desc("n_rows"), "key")
            # Any key beyond this limit accounts for only a fraction of an average partition's rows.
            hot_keys = [
                row["key"]
                for row in frequent_keys.limit(salt_bucket_count(spark)).collect()
            ]
            is_hot = col("key").isin(hot_keys)

            preaggregated = _combine_hot_keys(hashed_docs.filter(is_hot))
            non_hot_docs = hashed_docs.filter(~is_hot).withColumn(
                "n_copies", lit(1).cast("long")
            )
            entries = non_hot_docs.unionByName(
                preaggregated.filter("doc_id = delegate").drop("delegate")
            )
            buckets = _build_hash_chains(entries, directory, depth)
            buckets.write.option("compression", "zstd").parquet(f"{folder}/buckets")
            if hot_keys:
                representatives = (
                    spark.read.parquet(f"{folder}/buckets")
                    .filter(is_hot)
                    .drop("content")
                )
                representatives = materialize(
                    representatives.withColumnRenamed("doc_id", "delegate")
                )
                duplicates = preaggregated.filter("doc_id != delegate").select(
                    "doc_id", "delegate", "content"
                )
                duplicates.join(representatives, "delegate").select(
                    buckets.columns
                ).write.parquet(f"{folder}/buckets", "append")
                release(representatives)
            directory.withColumn("hash_bits", lit(hash_bits)).write.parquet(
                f"{folder}/directory"
            )
            release(key_counts, directory, preaggregated)
        return cls(spark, folder)

    def groups(self) -> DataFrame:
        """Return each document's `keep_id` (largest id with the same text), `group_size`, `kept` and `text_sha256`."""
        is_canonical = col("doc_id") == col("keep_id")
        return self.buckets.select(
            "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
        )

    def look_up(self, documents: DataFrame) -> DataFrame:
        """Look up new documents, such as a later crawl, returning `doc_id` and `keep_id` (null if no text matches)."""
        hashed_docs = _with_hash_key(documents, self.directory.first()["hash_bits"])
        indexed_texts = self.buckets.filter(isnotnull("content")).select(
            "key", "content", "keep_id"
        )
        return salted_lookup_join(
            hashed_docs, indexed_texts, ["key", "content"], "doc_id", "left"
        ).select("doc_id", "keep_id")


def _build_bucket_directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return the directory and its global depth. Each bucket is identified by its lowest possible key."""
    spark = keys.sparkSession
    prefix_counts = keys.groupBy(
        shiftright("key", KEY_BITS - MAX_DEPTH).alias("bits")
    ).agg(count("*").alias("n_keys"))
    levels = prefix_counts.withColumn(
        "level", explode(sequence(lit(0), lit(MAX_DEPTH - 1)))
    )
    slot_counts = levels.groupBy(
        "level", expr(f"shiftright(bits, {MAX_DEPTH} - level)").alias("slot")
    ).sum("n_keys")
    overflowing = materialize(
        slot_counts.filter(col("sum(n_keys)") > capacity).select("level", "slot")
    )
    depth = overflowing.agg(coalesce(F.max("level") + 1, lit(0))).first()[0]

    directory = spark.range(1, numPartitions=1).select(
        col("id").alias("slot"), lit(0).alias("local_depth")
    )
    splits = broadcast(overflowing.withColumn("splits", lit(1)))
    for level in range(depth):
        flagged_slots = directory.withColumn("level", lit(level)).join(
            splits, ["level", "slot"], "left"
        )
        directory = flagged_slots.select(
            explode(array(2 * col("slot"), 2 * col("slot") + 1)).alias("slot"),
            (col("local_depth") + zeroifnull("splits")).alias("local_depth"),
        )
    bucket = expr(
        f"shiftleft(shiftright(slot, {depth} - local_depth), {KEY_BITS} - local_depth)"
    )
    partition_id = shiftright(
        shiftright(bucket, KEY_BITS - depth) * shuffle_partitions(spark), depth
    ).cast("int")
    directory = materialize(
        directory.withColumns({"bucket": bucket, "owner": partition_id})
    )
    release(overflowing)
    return directory, depth


def _combine_hot_keys(df: DataFrame) -> DataFrame:
    """Salt hot keys to reduce skew. Per salt and text, only one representative (`delegate`) keeps its content."""
    salt = pmod(xxhash64("doc_id"), lit(shuffle_partitions(df.sparkSession)))
    content_window = (
        Window.partitionBy("key", salt)
        .orderBy("content")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    df = df.withColumns(
        {
            "delegate": F.max("doc_id").over(content_window),
            "n_copies": count("*").over(content_window),
        }
    )
    return materialize(
        df.withColumn("content", when(col("doc_id") == col("delegate"), col("content")))
    )


def _build_hash_chains(
    entries: DataFrame, directory: DataFrame, depth: int
) -> DataFrame:
    """Repartition entries by bucket owner and sort each key's collision chain by content."""
    bucketed = entries.withColumn("slot", shiftright("key", KEY_BITS - depth)).join(
        broadcast(directory), "slot"
    )
    chain_window = Window.partitionBy("key", "owner").orderBy("content")
    content_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    chains = bucketed.repartitionById(
        shuffle_partitions(entries.sparkSession), "owner"
    ).withColumns(
        {
            "link": dense_rank().over(chain_window),
            "keep_id": F.max("doc_id").over(content_window),
            "group_size": F.sum("n_copies").over(content_window),
        }
    )
    content = when(col("doc_id") == col("keep_id"), col("content")).alias("content")
    digest = sha2("content", 256).alias("text_sha256")
    return chains.select(
        "bucket", "key", "link", "doc_id", "keep_id", "group_size", digest, content
    )


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return `HashIndex.groups` from a temporary index, then delete the index. Empty input returns no rows."""
    spark = documents.sparkSession
    fs = FileSystemClient(documents.sparkSession)
    folder = f"{create_scratch_dir(spark, 'dedup')}/index"
    fs.make_folder(folder)
    try:
        return materialize(HashIndex.build(documents, folder).groups())
    finally:
        fs.remove_own_folder(folder)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group and preserving all columns."""
    return exclude_documents(
        documents, find_duplicate_groups(documents).filter(~col("kept"))
    )
