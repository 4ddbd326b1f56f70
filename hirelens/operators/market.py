"""Compare candidates' pay expectations with the market map's estimated pay ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from hirelens.frames import union_all
from hirelens.functions.text import normalize_lowercase
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.scale.timeline import Timeline, group_total, running_sum

_PAY_COLUMN = "compensation_expectation"
_PAY_RANGE_COLUMNS = ("est_comp_low", "est_comp_high")


def _valid_pay_ranges(market: DataFrame) -> DataFrame:
    ranges = market.filter(
        (col("est_comp_low") > 0) & (col("est_comp_low") <= col("est_comp_high"))
    )
    normalized = ranges.select(
        normalize_lowercase("company").alias("employer"),
        normalize_lowercase("location").alias("place"),
        *_PAY_RANGE_COLUMNS
    )
    return normalized.filter(col("place") != "")


def pay_vs_market(candidates: DataFrame, market: DataFrame) -> DataFrame:
    """Compare each pay expectation with the overall pay range for the candidate's current employer and location."""
    by_employer_location = (
        _valid_pay_ranges(market)
        .filter(col("employer") != "")
        .groupBy("employer", "place")
    )
    bands = by_employer_location.agg(
        F.min("est_comp_low").alias("band_low"),
        F.max("est_comp_high").alias("band_high"),
    )
    pay = col(_PAY_COLUMN)
    low = col("band_low")
    high = col("band_high")
    expectations = candidates.filter(pay > 0).select(
        "candidate_id",
        _PAY_COLUMN,
        normalize_lowercase("current_company").alias("employer"),
        normalize_lowercase("location").alias("place"),
    )
    return salted_lookup_join(
        expectations, bands, ["employer", "place"], "candidate_id"
    ).select(
        "candidate_id",
        _PAY_COLUMN,
        low,
        high,
        when(pay < low, "below")
        .when(pay > high, "above")
        .otherwise("within")
        .alias("standing"),
        (pay / (low / 2 + high / 2)).alias("midpoint_ratio"),
    )


def market_band_supply(market: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the candidates in each location who expect pay below, within or above each of its distinct pay ranges.

    To avoid a range join, the range bounds are added to each location's histogram of expectations, and the
    cumulative count is looked up at each bound.
    """
    bands = _valid_pay_ranges(market).drop("employer").distinct()
    bounds = bands.withColumn("pay", explode(array(*_PAY_RANGE_COLUMNS)))
    expectations = candidates.filter(col(_PAY_COLUMN) > 0).select(
        normalize_lowercase("location").alias("place"), col(_PAY_COLUMN).alias("pay")
    )
    amounts = union_all(
        expectations.withColumn("is_end", lit(False)),
        bounds.withColumn("is_end", lit(True)),
    )
    histogram = amounts.groupBy("place", "pay").agg(count_if(~col("is_end")).alias("n"))
    cumulative = Timeline.of_distinct(["place"], "pay").annotate(
        histogram, up_to=running_sum("n"), total=group_total("n")
    )

    per_band = bounds.join(cumulative, ["place", "pay"]).groupBy(
        col("place").alias("location"), *_PAY_RANGE_COLUMNS
    )
    n_below = F.min(col("up_to") - col("n"))
    n_up_to_high = F.max("up_to")
    return per_band.agg(
        n_below.alias("n_below"),
        (n_up_to_high - n_below).alias("n_within"),
        (F.max("total") - n_up_to_high).alias("n_above"),
    )
