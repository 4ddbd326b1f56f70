"""Analyses of hiring speed by stage, recruiter and role."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens import defaults
from hirelens.operators import aging, openings, workload
from hirelens.sources.store import Store


def stage_aging(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return per-stage averages followed by all stale stays in a single DataFrame."""
    return aging.stage_aging(Store(spark, store_dir).events)


def stage_duration_percentiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute the exact median and other percentiles of time in each stage.

    Unlike the mean, these are robust to outliers such as forgotten stays or mistyped years.
    """
    return aging.stage_duration_percentiles(Store(spark, store_dir).events)


def open_stay_aging(
    spark: SparkSession, store_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List the candidates who are still waiting in a stage after seven days.

    The stage aging report covers only completed stays. These stays are still open and actionable.
    """
    return aging.open_stay_aging(Store(spark, store_dir).events, as_of)


def stage_survival(
    spark: SparkSession, store_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Estimate the probability of remaining in a stage after each number of days, including open (censored) stays.

    Using only completed stays underestimates stage duration, because the slow ones have not ended yet.
    """
    return aging.stage_survival(Store(spark, store_dir).events, as_of)


def daily_stage_occupancy(
    spark: SparkSession, store_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Count the total and stale candidates in each stage at the start of each day.

    This shows when and where a backlog built up.
    """
    return workload.daily_stage_occupancy(Store(spark, store_dir).events, as_of)


def owner_bottlenecks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare each recruiter's speed and stale stays per stage with the stage average.

    Comparing within a stage avoids penalizing recruiters who handle slower stages.
    """
    return workload.owner_bottlenecks(Store(spark, store_dir).events)


def role_bottlenecks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each role's slowest stage and its share of the role's total waiting time.

    Speeding up this stage would reduce the role's time to hire the most.
    """
    store = Store(spark, store_dir)
    return workload.role_bottlenecks(store.events, store.candidates)


def owner_peak_load(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each recruiter's peak number of concurrent stays and when it was first reached.

    This distinguishes overloaded recruiters from slow ones.
    """
    return workload.owner_peak_load(Store(spark, store_dir).events)


def time_to_hire(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of days from application to hire, per role and channel.

    This indicates how much lead time a search needs.
    """
    store = Store(spark, store_dir)
    return openings.time_to_hire(store.candidates, store.events)


def opening_time_to_fill(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the applicant count, hire count and days to first hire for each opening.

    Applications reference only a role, so each is attributed to that role's latest opening as of the application.
    """
    store = Store(spark, store_dir)
    return openings.opening_time_to_fill(store.roles, store.candidates, store.events)


def role_fill_status(
    spark: SparkSession, store_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Summarize demand and supply per role: openings, headcount, overdue openings, applicants and hires.

    Includes roles with openings but no applicants, and roles with applicants but no openings.
    """
    store = Store(spark, store_dir)
    return openings.role_fill_status(store.roles, store.candidates, store.events, as_of)
