"""Funnel and conversion analysis jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens import defaults
from hirelens.operators import funnel, journeys, kpis, outlook, trends
from hirelens.sources.store import Store


def funnel_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute the overall funnel: candidates reaching each step, conversion between steps, and exits."""
    return funnel.funnel_metrics(Store(spark, store_dir).events)


def funnel_by(
    spark: SparkSession, store_dir: str, column: str = "source_channel"
) -> DataFrame:
    """Compute the funnel grouped by a candidate column, such as channel, location or owner."""
    store = Store(spark, store_dir)
    return funnel.role_funnel_metrics(store.events, store.candidates, by=column)


def reach_flags(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per candidate with a flag for each funnel step and exit reached.

    Join the result to any candidate attribute to build a custom funnel.
    """
    return funnel.stage_reach_flags(Store(spark, store_dir).events)


def funnel_cube(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute the funnel for every combination of role, channel and location, with subtotals.

    A dashboard can serve any combination of these filters from one pre-aggregated row without scanning the events.
    """
    store = Store(spark, store_dir)
    return funnel.funnel_cube(store.candidates, store.events)


def drop_off_by_channel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Break down each sourcing channel's drop-off by stage and exit type.

    Early rejections suggest that a channel's candidates are a poor fit, while withdrawals suggest low interest.
    """
    store = Store(spark, store_dir)
    return funnel.drop_off_by_channel(store.candidates, store.events)


def ordered_funnel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare the strict-order funnel with the number of candidates reaching each step in any order.

    The gap between the two shows how often steps are skipped or recorded out of order.
    """
    return journeys.ordered_funnel(Store(spark, store_dir).events)


def stage_transitions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute the frequency and duration of transitions between each pair of stages.

    Unlike the funnel, this shows skipped stages, backward transitions and restarts.
    """
    return journeys.stage_transitions(Store(spark, store_dir).events)


def stage_paths(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the stage sequences that candidates follow, with their frequency and length.

    Shows how much hiring follows the intended process and how many days deviations add.
    """
    return journeys.stage_paths(Store(spark, store_dir).events)


def expected_hires(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate the hire probability by role and stage, and the expected hires from active candidates.

    Compare the result with open headcount to find roles that need more sourcing.
    """
    store = Store(spark, store_dir)
    return outlook.expected_hires(store.events, store.candidates)


def cohort_funnel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute funnel progress within 14, 30, 60 and 90 days for each monthly application cohort.

    Fixed observation windows avoid a bias towards older cohorts, which have had longer to convert.
    """
    store = Store(spark, store_dir)
    return trends.cohort_funnel(store.candidates, store.events)


def weekly_application_trend(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count weekly applications per role, with week-over-week change, moving average and running total.

    Weeks without applications are included so that charts and averages reflect them.
    """
    return trends.weekly_application_trend(Store(spark, store_dir).candidates)


def kpi_history(
    spark: SparkSession,
    store_dir: str,
    since: date = defaults.HISTORY_START,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Compute the headline KPIs as of the start of each month.

    The history is reconstructed from timestamps in the tables, so it needs no snapshots of past reports.
    """
    store = Store(spark, store_dir)
    return kpis.kpi_history(
        store.candidates, store.events, store.scorecards, since, as_of
    )
