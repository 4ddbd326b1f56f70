"""Shared helpers for reading, normalising and joining the operators' input documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, max_by, struct
from pyspark.sql.types import NumericType, StringType

from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.sources.scratch import materialize

# Approximate row count at which hot keys (duplicate groups, shared lines) are salted across tasks.
HOT_KEY_ROW_THRESHOLD = 250


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate by `key_col`, keeping the row with the maximum `content_col`. Rows with a null key are dropped.

    Keys are checked for duplicates first, to avoid shuffling the texts when they are already unique.
    """
    df = df.filter(isnotnull(key_col))
    if (
        df.groupBy(key_col)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .isEmpty()
    ):
        return df
    tiebreak_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, StringType | NumericType)
    ]
    max_row = max_by(struct("*"), struct(content_col, *tiebreak_cols))
    return df.groupBy(key_col).agg(max_row.alias("row")).select("row.*")


def prepare_texts(docs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `passthrough_cols`, replacing null text with "" and deduplicating by id."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_key(
        docs_df.select(col("doc_id").cast("long"), text, *passthrough_cols)
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a materialised, possibly skewed `df` to a `lookup_df` that is unique on `join_key`, salting hot keys."""
    return salted_lookup_join(
        df,
        lookup_df,
        [join_key],
        salt_by,
        how,
        HotGroups.find(df, [join_key], HOT_KEY_ROW_THRESHOLD),
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and anti-join them against `excluded_df`, keeping all columns.

    The ids are materialised first so Spark knows their size and can broadcast them if small, avoiding a text shuffle.
    """
    docs_df = deduplicate_by_key(docs_df)
    ids_df = materialize(excluded_df.select("doc_id"))
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["doc_id"], "left_anti")


def replace_texts(docs_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and replace `text` via an inner join with `updates_df`, keeping all columns."""
    metadata_df = deduplicate_by_key(docs_df).select(
        "doc_id", struct("*").withField("text", lit("")).alias("row")
    )
    joined_df = metadata_df.join(updates_df.select("doc_id", "text"), "doc_id")
    return joined_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
