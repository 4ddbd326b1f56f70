"""Exact percentiles. Avoids Spark's `percentile`, which collects all distinct values of a group in one buffer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from hirelens.scale.timeline import Timeline, group_total, running_sum


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count `n`, the `mean` and one column per quantile of a non-null integer column, for each group.

    A percentile is the linearly interpolated value at position `quantile * (n - 1)` of the sorted values.
    It is read from a histogram whose cumulative count is computed in slices.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    cumulative_counts = Timeline.of_distinct(keys, value_col).annotate(
        histogram, up_to=running_sum("copies"), n=group_total("copies")
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("up_to") > position, col(value_col)))

    def compute_percentile(quantile: float) -> Column:
        position = (col("n") - 1) * quantile
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return cumulative_counts.groupBy(*keys, "n").agg(
        (F.sum(col(value_col).cast("double") * col("copies")) / col("n")).alias("mean"),
        *(
            compute_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
