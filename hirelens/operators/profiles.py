"""Column-level data profiling with a single scan per table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType

from hirelens.frames import create_small_df, union_all, with_columns_computed_once
from hirelens.functions.text import strip
from hirelens.schemas import INTEGER, TEXT, schema_of


def _unpivot_columns(df: DataFrame, start_index: int) -> DataFrame:
    """Unpivot to one row per cell, with its `column_no` and its value in either `number` or `text`."""

    def build_cell(column_no: int, name: str, is_number: bool) -> Column:
        number, text = (col(name), lit(None)) if is_number else (lit(None), col(name))
        values = number.cast(INTEGER).alias("number"), text.cast(TEXT).alias("text")
        return struct(lit(column_no).alias("column_no"), *values)

    cells = (
        build_cell(index, field.name, field.dataType == INTEGER)
        for index, field in enumerate(df.schema, start_index)
    )
    return df.select(inline(array(*cells)))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per table and column, including empty tables. Values are compared without normalization.

    Cells are first counted by value, which Spark partially aggregates before the shuffle, so a constant column does
    not cause skew. Ties for `top_value` resolve to the lowest number or the first string in code point order.
    """
    columns, cell_dfs = [], []
    for table_name, df in tables.items():
        cell_dfs.append(_unpivot_columns(df, len(columns)))
        columns += [(table_name, name) for name in df.columns]
    value_counts = union_all(*cell_dfs).groupBy("column_no", "number", "text").count()
    value_counts = with_columns_computed_once(value_counts, stripped=strip("text"))
    has_value = isnotnull("number") | isnotnull("text")
    is_blank = col("stripped") == ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    most_frequent = F.min(
        when(has_value, struct((-col("count")).alias("rarity"), "number", "text"))
    )
    counts = {
        "n_rows": F.sum("count"),
        "n_null": count_rows_where(~has_value),
        "n_blank": count_rows_where(is_blank),
        "n_padded": count_rows_where(~is_blank & (col("stripped") != col("text"))),
        "n_distinct": count_if(has_value),
    }
    profile = value_counts.groupBy("column_no").agg(
        *(count.alias(name) for name, count in counts.items()),
        coalesce(most_frequent["number"].cast(TEXT), most_frequent["text"]).alias(
            "top_value"
        ),
        (-most_frequent["rarity"]).alias("top_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    schema = schema_of(column_no=IntegerType(), table_name=TEXT, column_name=TEXT)
    column_metadata = [
        dict(zip(schema.names, (index, *names))) for index, names in enumerate(columns)
    ]
    report = create_small_df(profile.sparkSession, column_metadata, schema).join(
        profile, "column_no", "left"
    )
    return (
        report.orderBy("column_no")
        .limit(len(columns))
        .drop("column_no")
        .fillna(0, [*counts, "top_count"])
    )
