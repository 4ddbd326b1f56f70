"""Hot key detection and salted joins for skewed data.

Tracking systems assign unmatched imports to one catch-all candidate, and one role or employer can account for
a third of all applications. Aggregations tolerate this skew because Spark partially aggregates before the shuffle.
Joins and windows do not, so they detect hot groups first. Detection only affects partitioning:
results are the same regardless of which groups are detected.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hirelens.session import shuffle_partitions

HOT_ROWS_SETTING = "spark.hirelens.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

MAX_SALT_BUCKETS = 16_384

_SALT_BUCKETS_PER_PARTITION = 8
_SAMPLED_ROWS_PER_LARGE_GROUP = 20
_SALT = "_salt"


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread hot rows roughly evenly across shuffle partitions."""
    return min(
        MAX_SALT_BUCKETS, _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    )


def estimate_large_groups(df: DataFrame, key: Column, min_rows: int) -> DataFrame:
    """Estimate the `size` of each `key` group from a sample and return those estimated at `min_rows` or more."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_LARGE_GROUP / min_rows)
    sizes = (
        df.sample(fraction, seed=0)
        .groupBy(key)
        .agg((count("*") / fraction).alias("size"))
    )
    return sizes.filter(col("size") >= min_rows)


@dataclass(frozen=True)
class HotGroups:
    """Estimated row counts of hot groups, indexed by key hash."""

    sizes: Mapping[int, float]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[Column | str],
        min_rows: int = DEFAULT_HOT_ROWS,
    ) -> "HotGroups":
        """Find the largest groups, up to the salt bucket count. Any beyond that have under one bucket's share of `df`."""
        spark = df.sparkSession
        min_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(min_rows)))
        large_groups = estimate_large_groups(df, xxhash64(*keys), min_rows)
        return cls(
            dict(
                large_groups.orderBy(desc("size"))
                .limit(salt_bucket_count(spark))
                .collect()
            )
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def n_rows(self) -> float:
        return sum(self.sizes.values())

    def holds(self, keys: Sequence[Column | str]) -> Column:
        return xxhash64(*keys).isin(*self.sizes)

    def share_of(self, n_buckets: int, keys: Sequence[Column | str]) -> Column:
        """Return the bucket count for the row's group: proportional to size, rounded up to a power of two; 1 if not hot."""
        rows_per_bucket = self.n_rows / n_buckets
        hashes_by_share = defaultdict(list)
        for key_hash, size in self.sizes.items():
            hashes_by_share[
                2 ** max(0, math.ceil(math.log2(size / rows_per_bucket)))
            ].append(key_hash)
        shares = (
            when(xxhash64(*keys).isin(hashes), share)
            for share, hashes in hashes_by_share.items()
        )
        return coalesce(*shares, lit(1))


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot: HotGroups | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` that has no hot keys. Supports inner, left, left_semi and left_anti joins.

    Rows with a hot key are salted by `spread_by`, a column that varies within the key. Only lookup rows with hot
    keys are replicated per salt. Pass `hot` when the same skew can be detected on a cheaper DataFrame than `df`.
    """
    if _will_be_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    return SaltedRows(df, keys, spread_by, hot).join(lookup, how)


def _will_be_broadcast(lookup: DataFrame) -> bool:
    """Check whether `lookup` fits Spark's auto-broadcast threshold, which avoids shuffling the other side."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold > 0
        and int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


class SaltedRows:
    """The large side of a `salted_lookup_join`."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        hot: HotGroups | None = None,
    ):
        self.rows = df
        self._keys = list(keys)
        self._n_salts = None
        if hot := HotGroups.find(df, keys) if hot is None else hot:
            # Equal values of different types hash differently, so cast the keys to the same type on both sides.
            typed_keys = [col(name).try_cast(dict(df.dtypes)[name]) for name in keys]
            self._n_salts = hot.share_of(salt_bucket_count(df.sparkSession), typed_keys)
            self.rows = df.withColumn(_SALT, pmod(F.hash(spread_by), self._n_salts))
            self._keys = [*keys, _SALT]

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        if self._n_salts is not None:
            lookup = lookup.withColumn(
                _SALT, explode(sequence(lit(0), self._n_salts - 1))
            )
        return self.rows.join(lookup, self._keys, how).drop(_SALT)

    @contextmanager
    def laid_out(self) -> Iterator["SaltedRows"]:
        """Repartition, sort and cache the rows once, so that repeated joins shuffle only the lookup side."""
        partitioned = self.rows.repartition(
            shuffle_partitions(self.rows.sparkSession), *self._keys
        )
        self.rows = partitioned.sortWithinPartitions(*self._keys).persist()
        try:
            yield self
        finally:
            self.rows.unpersist()
