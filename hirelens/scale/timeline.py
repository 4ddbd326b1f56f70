"""Ordered windows that never put a whole hot group into one task.

A hot group is cut into consecutive slices. Each slice is windowed on its own, and what it needs to know
about the other slices, such as the last row before it or the sum so far, comes from one summary row per
slice. The result equals that of a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rand,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hirelens.functions import as_column, array_literal
from hirelens.scale.hot_groups import HotGroups, salt_bucket_count

_SAMPLES_PER_BOUNDARY = 16
_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed in slices.

    `scan` runs over the rows of a slice and again over the slices' summaries, `summarize` reduces a slice's
    values given their order, and `combine` merges the result inside the slice with the one from outside.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: str) -> SlicedWindowFunction:
    """A struct of the preceding row's columns; null on the group's first row."""
    return SlicedWindowFunction(
        struct(*columns),
        lambda value, window: lag(value).over(window),
        max_by,
        coalesce,
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """A struct of the following row's columns; null on the group's last row."""
    return SlicedWindowFunction(
        struct(*columns),
        lambda value, window: lead(value).over(window),
        min_by,
        coalesce,
    )


def max_before(column: Column | str) -> SlicedWindowFunction:
    """The greatest value on any earlier row; null if there is none."""
    return SlicedWindowFunction(
        as_column(column),
        lambda value, window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda value, _: F.max(value),
        greatest,
    )


def running_sum(column: Column | str) -> SlicedWindowFunction:
    """The sum of a non-null column over this row and all earlier ones."""
    return SlicedWindowFunction(
        as_column(column),
        lambda value, window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda value, _: F.sum(value),
        lambda inside, outside: zeroifnull(inside)
        + zeroifnull(outside)
        + as_column(column),
    )


def group_total(column: Column | str) -> SlicedWindowFunction:
    """The sum over the whole group."""
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        as_column(column),
        lambda value, window: F.sum(value).over(window.rowsBetween(*everything)),
        lambda value, _: F.sum(value),
        lambda inside, outside: coalesce(outside, inside),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by `keys` and ordered by `order`, which are non-null integer columns."""

    keys: Sequence[str]
    order: Sequence[str]
    with_slice: Callable[[DataFrame], DataFrame] | None = None
    hot: HotGroups | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotGroups | None = None,
    ) -> "Timeline":
        """Cut only the hot groups, at rows drawn at random, so that slices are even wherever rows crowd."""
        hot = HotGroups.find(rows, keys) if hot is None else hot
        if not hot:
            return cls(keys, order)
        n_cuts = salt_bucket_count(rows.sparkSession) - 1
        position = array(xxhash64(*keys), *(col(name).cast("long") for name in order))
        drawn = rows.filter(hot.holds(keys)).sample(
            min(1.0, _SAMPLES_PER_BOUNDARY * n_cuts / hot.n_rows), seed=0
        )
        cuts = sorted(
            row[0]
            for row in drawn.select(position).orderBy(rand(0)).limit(n_cuts).collect()
        )
        return cls(
            keys,
            order,
            partial(_with_slice_index, cuts, when(hot.holds(keys), position)),
            hot,
        )

    @classmethod
    def of_distinct(
        cls, keys: Sequence[str], order: str, width: int = 1 << 16
    ) -> "Timeline":
        """For rows whose `order` is unique in their group, as in a histogram: at most `width` per slice."""
        return cls.in_slices(keys, [order], floor(col(order) / width))

    @classmethod
    def in_slices(
        cls, keys: Sequence[str], order: Sequence[str], number: Column
    ) -> "Timeline":
        """For rows that already fall into small slices: they are ordered by the slice's `number`, then by `order`."""
        return cls(keys, order, lambda rows: rows.withColumn(_SLICE, number))

    def annotate(self, rows: DataFrame, **running: SlicedWindowFunction) -> DataFrame:
        """Add one column per keyword to the rows."""
        if self.with_slice is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            nothing = lit(None)
            return rows.withColumns(
                {
                    name: it.combine(it.scan(it.value, window), nothing)
                    for name, it in running.items()
                }
            )
        sliced = self.with_slice(rows)
        piece = [*self.keys, _SLICE]
        window = Window.partitionBy(*piece).orderBy(*self.order)
        inside = sliced.withColumns(
            {name: it.scan(it.value, window) for name, it in running.items()}
        )
        same_piece = [col(name).eqNullSafe(col(f"_outside_{name}")) for name in piece]
        return inside.join(
            self._from_other_slices(sliced, running), same_piece, "left"
        ).select(
            *rows.columns,
            *(
                it.combine(col(name), col(f"_outside_{name}")).alias(name)
                for name, it in running.items()
            ),
        )

    def _from_other_slices(
        self, sliced: DataFrame, running: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        if self.hot:
            sliced = sliced.filter(self.hot.holds(self.keys))
        order = struct(*self.order)
        summaries = sliced.groupBy(_SLICE, *self.keys).agg(
            *(it.summarize(it.value, order).alias(name) for name, it in running.items())
        )
        across = Window.partitionBy(*self.keys).orderBy(_SLICE)
        outside = summaries.select(
            *(col(name).alias(f"_outside_{name}") for name in (*self.keys, _SLICE)),
            *(
                it.scan(col(name), across).alias(f"_outside_{name}")
                for name, it in running.items()
            ),
        )
        # There is at most one slice per hot group and one more per cut: 2 * MAX_PIECES, whatever the input.
        return broadcast(outside) if self.hot else outside


def _with_slice_index(
    cuts: list[list[int]], position: Column, rows: DataFrame
) -> DataFrame:
    """Add the number of sorted `cuts` at or before the row's position; null without a position.

    This is a binary search with one projection per step, which keeps it inside generated code.
    """
    rows = rows.withColumn(_POSITION, position).withColumn(
        _SLICE, when(isnotnull(_POSITION), 0)
    )
    for bit in reversed(range(len(cuts).bit_length())):
        stride = 1 << bit
        pivots = array_literal(cuts[stride - 1 :: 2 * stride], "array<bigint>")
        passed = when(get(pivots, col(_SLICE)) <= col(_POSITION), 1).otherwise(0)
        rows = rows.withColumn(_SLICE, 2 * col(_SLICE) + passed)
    return rows.drop(_POSITION)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    spread_by: str,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add to each row the struct `match`: its key's latest `history` row at or before `time`, or null.

    Both sides have `keys` and `time`. The struct holds `time` and the other columns of `history`, the greatest
    of which settle ties. The sides are sorted together, so no row meets more than one partner. `spread_by`
    tells apart rows that share key and time.
    """
    payload = struct(
        time, *(name for name in history.columns if name not in (*keys, time))
    )
    asking = rows.withColumn("_turn", F.hash(spread_by).cast("long") + (1 << 32))
    answering = history.groupBy(*keys, time).agg(
        F.max(payload).alias("_payload"), lit(0).alias("_turn")
    )
    both = asking.unionByName(answering, allowMissingColumns=True)
    matched = Timeline.of(both, keys, [time, "_turn"], hot).annotate(
        both, match=max_before("_payload")
    )
    return matched.filter(col("_turn") > 0).select(*rows.columns, "match")
