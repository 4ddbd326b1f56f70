"""Approximate views that are cheap to refresh."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import sketches
from hirelens.sources.store import Store


def approx_reach_rollup(
    spark: SparkSession, store_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the `daily_reach` sketch table and estimate distinct candidates per period from that table alone.

    Distinct counts are not additive across days, but sketches are mergeable, so any period needs only a few small rows.
    """
    daily_sketches = sketches.daily_reach_sketches(Store(spark, store_dir).events)
    return sketches.reach_rollup(
        Store.or_scratch(spark, target_dir).save("daily_reach", daily_sketches)
    )


def approx_stay_percentiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of time in each stage, by month.

    This shows whether a stage is getting slower, in a single pass and without sorting the stays.
    """
    return sketches.approx_stay_percentiles(Store(spark, store_dir).events)


def approx_feeder_employers(
    spark: SparkSession, store_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most common employers among applicants and flag whether the market map covers them.

    Employers missing from the map are the highest priority for pay range research.
    """
    store = Store(spark, store_dir)
    return sketches.approx_feeder_employers(store.candidates, store.market, min_share)
