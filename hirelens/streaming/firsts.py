"""First-occurrence tracking for exact distinct counts and deduplication in streams.

Streaming `dropDuplicates` shuffles every row of a key to one task. A streaming count avoids that skew through
partial aggregation before the shuffle. The stream therefore keeps a running count per key, and each batch contains
both its input rows and the updated counts. A key is new if its count in the batch equals its running count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hirelens.frames import union_all


class FirstOccurrenceTracker:
    """Detects the batch in which each key first satisfies each named condition."""

    def __init__(self, keys: Sequence[str], conditions: Mapping[str, Column]):
        self._keys = list(keys)
        self._tests = conditions

    def track(self, stream: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the stream to run in update mode. `keep` lists extra columns, which must be constant per key."""
        indicators = (
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in self._tests.items()
        )
        rows = stream.select(*self._keys, *keep, *indicators)
        counts = rows.groupBy(self._keys).agg(
            *(F.sum(name).alias(name) for name in self._tests)
        )
        return union_all(
            rows.withColumns({name: -col(name) for name in self._tests}), counts
        )

    def within(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch from `track` to one row per key, flagging each condition met for the first time."""
        passthrough_columns = [
            name for name in batch.columns if name not in (*self._keys, *self._tests)
        ]
        return batch.groupBy(self._keys).agg(
            *(F.max(name).alias(name) for name in passthrough_columns),
            *(
                ((F.max(name) > 0) & (F.sum(name) == 0)).alias(name)
                for name in self._tests
            ),
        )
