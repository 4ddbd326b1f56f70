"""Token-based feature encoding.

Each model reads one `tokens` array per row. Every token, however rare, is hashed to a feature index. Feature hashing
needs no vocabulary, and `MOST_SLOTS` caps the model size regardless of data volume. Implausible values are treated
as missing.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log,
    when,
)

from hirelens.functions.times import parse_epoch_seconds, to_epoch_seconds

FEWEST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 21
_SLOTS_PER_TOKEN = 8

LOWEST_PAY = 10_000
TYPICAL_PAY = 100_000
HIGHEST_PAY = 1_000_000
MAX_EXPERIENCE_YEARS = 50


def encode_category(name: str, value: Column) -> Column:
    """Encode a categorical value as a single token. Null is treated as its own category."""
    return array(concat_ws("=", lit(name), value))


def encode_thermometer(
    name: str, value: Column, thresholds: Sequence[int], typical: int = 0
) -> Column:
    """Emit one token per threshold between `value` and the `typical` baseline, so similar values share most tokens.

    Null produces no tokens, the same as the baseline value.
    """
    tokens = (
        when(value >= t if t > typical else value < t, f"{name}={t}")
        for t in thresholds
    )
    return array_remove(array(*(token.otherwise("") for token in tokens)), "")


def encode_experience() -> Column:
    """Thermometer-encode years of experience, with wider bins where an extra year matters less."""
    years = col("years_experience")
    thresholds = (*range(1, 11), 12, 14, 17, 20)
    return encode_thermometer(
        "years",
        when(years.between(0, MAX_EXPERIENCE_YEARS), years),
        thresholds,
        typical=5,
    )


def log_pay() -> Column:
    """Return the log ratio of the pay expectation to `TYPICAL_PAY`, or null if the pay is out of range."""
    pay = col("compensation_expectation")
    return when(pay.between(LOWEST_PAY, HIGHEST_PAY), log(pay / TYPICAL_PAY))


def is_before_cutoff(timestamp_col: str, cutoff: date) -> Column:
    """Return whether the timestamp is parseable and before the cutoff. The result is never null."""
    return coalesce(
        parse_epoch_seconds(timestamp_col) < to_epoch_seconds(cutoff), lit(False)
    )


def deduplicate_with_weights(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each distinct combination of `columns`, with its row count as `weight`."""
    return df.groupBy(*columns).agg(count("*").alias("weight"))


def fit_vectorizer(examples: DataFrame) -> HashingTF:
    """Build a binary HashingTF from `tokens` to `features`, sized for several hash buckets per distinct token."""
    n_tokens = (
        examples.select(explode("tokens").alias("token"))
        .agg(approx_count_distinct("token"))
        .first()[0]
    )
    n_features = min(
        max(1 << (_SLOTS_PER_TOKEN * n_tokens).bit_length(), FEWEST_SLOTS), MOST_SLOTS
    )
    return HashingTF(
        numFeatures=n_features, binary=True, inputCol="tokens", outputCol="features"
    )
