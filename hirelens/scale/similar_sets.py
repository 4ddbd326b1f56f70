"""For each query set, find one stored set that meets a Jaccard similarity threshold, without comparing all pairs.

Sets are bucketed by MinHash LSH bands, and fine buckets subdivide coarse ones using additional hashes. The search
starts at the finest level, exact matches, and unmatched query sets fall back to coarser levels. Each bucket's few
smallest sets are tried first, since they are the likeliest matches and resolve most queries. For the remaining
queries, oversized buckets are searched exactly with prefix filtering on the rarest items. A match that shares a
coarse bucket is therefore never missed, regardless of bucket size.

A set has far more buckets than items, but all sets in a bucket contain the item that produced its first hash, the
lead item. Each set is therefore shuffled once per lead item and exploded into buckets only in the task searching them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hirelens.frames import top_n_per_group, union_all, with_columns_computed_once
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.session import default_settings, shuffle_partitions
from hirelens.sources.scratch import materialize, materialize_with_metrics, tidy

# Two sets that are exactly at the threshold share a coarse bucket with at least this probability.
BAND_RECALL = 0.998
CANDIDATES_PER_BUCKET = 12

_COARSE_BAND_PROBABILITY = 0.2
_EXTRA_HASHES = 2
_UNROLLED_ITEMS = 8

# These only affect partitioning: stored sets and query sets per partition key (`home`), and total items per task.
_SETS_PER_PIECE = 50_000
_SEEKING_PER_PIECE = 200_000
_ITEMS_PER_TASK = 100_000

_BUCKET_KEY = ["bucket", "home"]
# Lets a join on (`bucket`, `home`) reuse the existing partitioning by `home`.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


@dataclass(frozen=True)
class Bucketing:
    """Expressions for a set's `bucket` in each band (1-based) and the `lead` key shared by all sets in that bucket."""

    n_bands: int
    lead: Callable[[Column], Column]
    bucket: Callable[[Column], Column]


@tidy
def similar_set_for_each(
    seeking: DataFrame, stored: DataFrame, threshold: float
) -> DataFrame:
    """Return at most one match (`id`, `match_id`, `similarity`) per query set in `seeking`; the similarity is exact.

    Both inputs have a unique `id` and distinct, sorted, non-empty `items` arrays. Identical sets always match.
    """
    levels = build_bucketing_levels(threshold)
    results = []
    seeking, stored = _hash_items(seeking, stored)
    for generate_pairs, buckets in [
        *((offered_pairs, level) for level in levels),
        (crowded_pairs, levels[-1]),
    ]:
        if results:
            seeking = materialize(seeking.join(results[-1], "id", "left_anti"))
        pairs = generate_pairs(seeking, stored, buckets, threshold)
        overlap = size(array_intersect("items", "match_items"))
        pairs = with_columns_computed_once(pairs, shared=overlap).withColumn(
            "similarity",
            col("shared") / (size("items") + size("match_items") - col("shared")),
        )
        best_match = F.max(struct("similarity", "match_id")).alias("best")
        matches = (
            pairs.filter(col("similarity") >= threshold).groupBy("id").agg(best_match)
        )
        with default_settings(seeking.sparkSession, _COPARTITIONED_JOIN_SETTINGS):
            results.append(materialize(matches.select("id", "best.*")))
    return union_all(*results)


def _hash_items(*dfs: DataFrame) -> list[DataFrame]:
    """Replace items with hashes, which are cheaper to shuffle and compare, unless there is a hash collision."""
    items = union_all(
        *(df.select(explode("items").alias("item")) for df in dfs)
    ).distinct()
    if items.groupBy(xxhash64("item")).count().filter(col("count") > 1).count():
        return list(dfs)
    return [
        df.withColumn("items", transform("items", lambda item: xxhash64(item)))
        for df in dfs
    ]


def build_bucketing_levels(threshold: float) -> list[Bucketing]:
    """Build the bucketing scheme for each level, from finest to coarsest."""
    if not 0 < threshold <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    exact_level = Bucketing(
        1, lead=lambda band: xxhash64("items"), bucket=lambda band: xxhash64("items")
    )
    if threshold == 1:
        return [exact_level]
    n_coarse_hashes = max(1, round(math.log(_COARSE_BAND_PROBABILITY, threshold)))
    n_bands = math.ceil(math.log(1 - BAND_RECALL, 1 - threshold**n_coarse_hashes))

    def hash_lead_item(band: Column) -> Column:
        hashed = transform(
            "items",
            lambda item: struct(xxhash64(item, band * 1_000), item.alias("item")),
        )
        return xxhash64(array_min(hashed)["item"])

    def build_level(n_hashes: int) -> Bucketing:
        offsets = range(n_hashes)
        return Bucketing(
            n_bands,
            hash_lead_item,
            lambda band: xxhash64(*(_min_hash(band * 1_000 + i) for i in offsets)),
        )

    return [
        exact_level,
        build_level(n_coarse_hashes + _EXTRA_HASHES),
        build_level(n_coarse_hashes),
    ]


def _min_hash(seed: Column) -> Column:
    """Return the minimum hash of `items`. Spark has no codegen for array loops, so short arrays are unrolled."""
    items = col("items")
    first_items = (coalesce(get(items, i), items[0]) for i in range(_UNROLLED_ITEMS))
    unrolled = least(*(xxhash64(item, seed) for item in first_items))
    looped = array_min(transform(items, lambda item: xxhash64(item, seed)))
    return when(size(items) <= _UNROLLED_ITEMS, unrolled).otherwise(looped)


def _salt_count_for_key(hot: HotGroups, key: Column, rows_per_salt: int) -> Column:
    return hot.share_of(math.ceil(hot.n_rows / rows_per_salt), [key]) if hot else lit(1)


def _copartition_by_bucket(
    seeking: DataFrame, stored: DataFrame, buckets: Bucketing
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides to one row per set and `bucket`, co-partitioned by `home`, the optionally salted lead key.

    A hot lead key's buckets are split across several partition keys. If a key still has too many query sets, they are
    salted and the stored sets replicated. Either way, a query set is co-located with all stored sets in its bucket.
    """
    bands = sequence(lit(1), lit(buckets.n_bands))
    lead_keys = stored.select(explode("items").alias("item")).select(
        xxhash64("item").alias("lead")
    )
    hot_leads = HotGroups.find(lead_keys, ["lead"], _SETS_PER_PIECE)

    def get_partition_key(lead_key: Column, band: Column) -> Column:
        if not hot_leads:
            return lead_key
        n_salts = _salt_count_for_key(hot_leads, lead_key, _SETS_PER_PIECE)
        return when(
            n_salts > 1, xxhash64(lead_key, pmod(buckets.bucket(band), n_salts))
        ).otherwise(lead_key)

    partition_keys = zip_with(
        transform(bands, buckets.lead), bands, get_partition_key
    ).alias("homes")

    def assign_partition_keys(df: DataFrame) -> tuple[DataFrame, int]:
        df, metrics = materialize_with_metrics(
            df.select("id", "items", partition_keys), n_items=F.sum(size("items"))
        )
        return (
            df.withColumn("home", explode(array_distinct("homes"))),
            metrics["n_items"] or 0,
        )

    (seeking, n_query_items), (stored, n_stored_items) = assign_partition_keys(
        seeking
    ), assign_partition_keys(stored)
    n_replicas = _salt_count_for_key(
        HotGroups.find(seeking, ["home"], _SEEKING_PER_PIECE),
        col("home"),
        _SEEKING_PER_PIECE,
    )
    n_partitions = max(
        shuffle_partitions(seeking.sparkSession),
        (n_query_items + n_stored_items) // _ITEMS_PER_TASK,
    )

    def repartition_and_explode(df: DataFrame, salt: Column) -> DataFrame:
        band_mask = transform("homes", lambda key: key == col("home")).alias(
            "bands_here"
        )
        salted = df.withColumn("copy", salt).select(
            "id", "items", band_mask, xxhash64("home", "copy").alias("home")
        )
        exploded = salted.repartition(n_partitions, "home").select(
            "*", posexplode("bands_here").alias("place", "is_here")
        )
        return exploded.filter("is_here").select("id", "items", "home", bucket)

    bucket = buckets.bucket(col("place") + 1).alias("bucket")
    query_salt = pmod(F.hash("id"), n_replicas)
    all_salts = explode(sequence(lit(0), n_replicas - 1))
    return repartition_and_explode(seeking, query_salt), repartition_and_explode(
        stored, all_salts
    )


def offered_pairs(
    seeking: DataFrame, stored: DataFrame, buckets: Bucketing, threshold: float
) -> DataFrame:
    """Pair each query set with its buckets' smallest sets (`match_id`, `match_items`), then filter by size ratio."""
    seeking, stored = _copartition_by_bucket(seeking, stored, buckets)
    smallest = top_n_per_group(
        stored,
        _BUCKET_KEY,
        [size("items"), xxhash64("id", "bucket")],
        CANDIDATES_PER_BUCKET,
    )
    candidates = smallest.select(
        *_BUCKET_KEY, col("id").alias("match_id"), col("items").alias("match_items")
    )
    pairs = seeking.join(candidates.hint("merge"), _BUCKET_KEY).drop(*_BUCKET_KEY)
    sizes = size("items"), size("match_items")
    return pairs.filter(least(*sizes) / greatest(*sizes) >= threshold)


def crowded_pairs(
    seeking: DataFrame, stored: DataFrame, buckets: Bucketing, threshold: float
) -> DataFrame:
    """Return candidate pairs from buckets larger than `CANDIDATES_PER_BUCKET`, with the schema of `offered_pairs`.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with items sorted rarest first, the position of the first
    shared item bounds the overlap of two sets, so only the first few items of each set need to be indexed.
    """
    item_counts = materialize(
        stored.select(explode("items").alias("item")).groupBy("item").count()
    )

    def sort_items_by_frequency(df: DataFrame) -> DataFrame:
        exploded = salted_lookup_join(
            df.select("id", explode("items").alias("item")),
            item_counts,
            ["item"],
            "id",
            "left",
        )
        sorted_items = sort_array(collect_list(struct("count", "item")))
        return exploded.groupBy("id").agg(sorted_items["item"].alias("items"))

    def build_prefix_index(df: DataFrame) -> DataFrame:
        exploded = df.select("*", posexplode("items").alias("place", "item"))
        exploded = exploded.withColumn("n_left", size("items") - col("place"))
        prefix_items = exploded.filter(col("n_left") / size("items") >= threshold)
        return prefix_items.select(
            xxhash64("bucket", "item").alias("cell"), "home", "id", "items", "n_left"
        )

    seeking, stored = _copartition_by_bucket(
        sort_items_by_frequency(seeking), sort_items_by_frequency(stored), buckets
    )
    oversized = stored.withColumn(
        "count", count("*").over(Window.partitionBy(*_BUCKET_KEY))
    )
    oversized = oversized.filter(col("count") > CANDIDATES_PER_BUCKET)
    query_prefixes = build_prefix_index(
        seeking.join(oversized.hint("merge"), _BUCKET_KEY, "left_semi")
    )
    stored_prefixes = build_prefix_index(oversized).toDF(
        "cell", "home", "match_id", "match_items", "match_n_left"
    )
    max_overlap = least("n_left", "match_n_left")
    can_match = (
        max_overlap / (size("items") + size("match_items") - max_overlap) >= threshold
    )
    pairs = query_prefixes.join(stored_prefixes.hint("merge"), ["cell", "home"])
    return pairs.filter(can_match).select("id", "items", "match_id", "match_items")
