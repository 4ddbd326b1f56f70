"""Shared helpers for creating and reshaping DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelens.functions.times import parse_epoch_seconds


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from any plan."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, group by `keys` and sum every other column."""
    union_df = union_all(*dfs)
    return union_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in union_df.columns if name not in keys)
    )


def collect_distinct_values(
    df: DataFrame, column: Column | str, limit: int
) -> list | None:
    """Collect the sorted distinct non-null values, or return None if there are more than `limit`."""
    rows = df.select(column).dropna().distinct().limit(limit + 1).collect()
    return sorted(row[0] for row in rows) if len(rows) <= limit else None


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With `withColumns`, the optimiser would inline the expression into every later filter that references the column.
    A generator prevents this, while filters on the other columns are still pushed down to the scan.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def with_epoch_seconds(df: DataFrame, **source_cols: str) -> DataFrame:
    """Add epoch-second columns, null where unparseable: `with_epoch_seconds(candidates, applied="applied_at")`."""
    return with_columns_computed_once(
        df,
        **{name: parse_epoch_seconds(source) for name, source in source_cols.items()},
    )


def filter_valid_times(df: DataFrame, **source_cols: str) -> DataFrame:
    """Apply `with_epoch_seconds` and keep only the rows where all of those timestamps are valid."""
    parsed_df = with_epoch_seconds(df, **source_cols)
    return reduce(lambda acc, name: acc.where(isnotnull(name)), source_cols, parsed_df)


def explode_by_conditions(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in `label_col`."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.withColumn(label_col, explode(labels)).where(isnotnull(label_col))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Spark applies the limit map-side before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n)


def build_long_report(
    sources: Sequence[tuple[DataFrame, Mapping[str, Column]]],
    metric_names: Sequence[str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Build a long-format report with one (`label_col`, `value_col`) row per metric, in `metric_names` order.

    Each source pairs a DataFrame with the aggregates it provides. Its requested metrics are computed in a single
    aggregation, and it is not read if none are requested.
    """
    unknown_metrics = set(metric_names).difference(*(metrics for _, metrics in sources))
    if unknown_metrics:
        raise ValueError(f"unknown {label_col}: {', '.join(sorted(unknown_metrics))}")
    metric_dfs = []
    for df, metrics in sources:
        requested_names = [name for name in metrics if name in metric_names]
        if requested_names:
            agg_df = df.agg(*(metrics[name].alias(name) for name in requested_names))
            metric_dfs.append(agg_df.unpivot([], requested_names, label_col, value_col))
    return sort_by_label_order(union_all(*metric_dfs), label_col, metric_names)


def sort_by_label_order(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Sort a report with one row per label in `labels` order. The limit avoids a global sort's sampling pass."""
    return df.orderBy(array_position(lit(list(labels)), col(label_col))).limit(
        len(labels)
    )
