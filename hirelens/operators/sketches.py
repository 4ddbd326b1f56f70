"""Approximate aggregations using small mergeable sketches, for frequently refreshed views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    left,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    trunc,
)

from hirelens.frames import union_all, with_columns_computed_once
from hirelens.functions.text import normalize_lowercase
from hirelens.functions.times import SECONDS_PER_DAY, seconds_to_date
from hirelens.operators.events import get_closed_stays, entries, stage_filter
from hirelens.stages import STAGES, StageModel

# 2**14 HyperLogLog registers: a standard error of 0.8% in about 8 KB.
HLL_PRECISION = 14

# The relative rank error of an approximate percentile is about 1 / accuracy.
PERCENTILE_ACCURACY = 2_000
MONTHLY_PERCENTILES = {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Length of the `yyyy-MM-dd` prefix that identifies a period at each grain.
_GRAIN_PREFIX_LENGTHS = {"day": 10, "month": 7, "year": 4}
_SKETCH_MERGE_BUCKETS = 256


def daily_reach_sketches(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Compute `n_events` and a HyperLogLog `sketch` of candidate IDs per valid stage and entry `day`."""
    per_day = entries(events, stages.valid).groupBy(
        "stage_name", seconds_to_date("entered").alias("day")
    )
    return per_day.agg(
        count("*").alias("n_events"),
        hll_sketch_agg("candidate_id", HLL_PRECISION).alias("sketch"),
    )


def reach_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Roll up event counts and approximate distinct candidates per stage by day, month, year and all time."""
    day = col("day").cast("string")
    periods = {
        grain: left(day, lit(length)) for grain, length in _GRAIN_PREFIX_LENGTHS.items()
    } | {"all": lit("all")}
    period_structs = (
        struct(lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    )
    per_period = daily_sketches.select("*", inline(array(*period_structs))).groupBy(
        "stage_name", "grain", "period"
    )
    return per_period.agg(
        F.sum("n_events").alias("n_events"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_candidates"),
    )


def approx_stay_percentiles(
    events: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Compute the approximate median and tail percentiles of time in each active stage, by entry month."""
    stays = get_closed_stays(stage_filter(events, stages.active))
    percentiles = percentile_approx(
        "seconds", list(MONTHLY_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return stays.groupBy(
        "stage_name", trunc(seconds_to_date("entered"), "month").alias("entry_month")
    ).agg(
        count("*").alias("n_stays"),
        *(
            (percentiles[index] / SECONDS_PER_DAY).alias(name)
            for index, name in enumerate(MONTHLY_PERCENTILES)
        ),
    )


def approx_feeder_employers(
    candidates: DataFrame, market: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the most common employers among applicants and flag those in the market map.

    Includes every employer with at least `min_share` of the applicants and none with less than half of that. Each
    task emits one frequent-items sketch, so the shuffle does not grow with the number of employers.
    """
    # A sketch that tracks m items has an error below 3 / m of the row count, here an eighth of `min_share`.
    max_items_tracked = round(24 / min_share)
    employers = with_columns_computed_once(
        candidates, company=normalize_lowercase("current_company")
    ).select("company")
    # A task with no sketch to combine fails, so always add a placeholder row, and move the partial
    # sketches (at most _SKETCH_MERGE_BUCKETS) into a single partition before combining them.
    placeholder = candidates.sparkSession.range(1, numPartitions=1).select(
        lit("").alias("company")
    )
    buckets = union_all(employers, placeholder).groupBy(
        pmod(spark_partition_id(), lit(_SKETCH_MERGE_BUCKETS))
    )
    sketches = buckets.agg(
        expr(f"approx_top_k_accumulate(company, {max_items_tracked})").alias("sketch"),
        count_if(col("company") != "").alias("n"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {round(2 / min_share)})"
    combined = sketches.repartition(1).agg(
        expr(top_k_sql).alias("top"), F.sum("n").alias("n")
    )
    employer_counts = combined.select("n", inline("top"))
    top_employers = employer_counts.filter(
        (col("item") != "") & (col("count") >= 0.75 * min_share * col("n"))
    )
    market_companies = market.select(
        normalize_lowercase("company").alias("mapped")
    ).distinct()
    return top_employers.join(
        market_companies, col("item") == col("mapped"), "left"
    ).select(
        col("item").alias("company"),
        col("count").alias("approx_candidates"),
        isnotnull("mapped").alias("in_market_map"),
    )
