"""Drill-down queries that return the candidates and events underlying the report metrics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import aging, cleaning, events, funnel, hygiene
from hirelens.sources.store import Store
from hirelens.stages import STAGES


def stage_filter(
    spark: SparkSession,
    store_dir: str,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (STAGES.invalid_mark,),
) -> DataFrame:
    """Filter events by the stage labels to include or exclude."""
    return events.stage_filter(Store(spark, store_dir).events, include, exclude)


def stage_members(
    spark: SparkSession, store_dir: str, stage: str = STAGES.panel
) -> DataFrame:
    """Return the candidates who have been in the given stage."""
    return events.get_candidates_in_stages(Store(spark, store_dir).events, stage)


def events_with_role(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the events underlying the role funnel, with each candidate's target role."""
    store = Store(spark, store_dir)
    return events.events_with_role(store.events, store.candidates)


def dated_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the events underlying the weekly report, with their entry date and week."""
    return events.bucket_events_by_date(Store(spark, store_dir).events)


def latest_stage(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each candidate's latest event and event count."""
    return events.latest_stage(Store(spark, store_dir).events)


def stage_intervals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the completed stage intervals underlying the aging reports, with their duration in days."""
    return aging.stage_intervals(Store(spark, store_dir).events)


def stale_intervals(
    spark: SparkSession, store_dir: str, days: int = STAGES.stale_after_days
) -> DataFrame:
    """Return the completed stage intervals longer than the given number of days."""
    return aging.stale_intervals(
        Store(spark, store_dir).events, replace(STAGES, stale_after_days=days)
    )


def panel_scored(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the panel candidates who have a scorecard."""
    store = Store(spark, store_dir)
    return hygiene.panel_scored(store.events, store.scorecards)


def panel_unscored(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the panel candidates who have no scorecard."""
    store = Store(spark, store_dir)
    return hygiene.panel_unscored(store.events, store.scorecards)


def missing_prerequisite(
    spark: SparkSession,
    store_dir: str,
    stage: str = STAGES.hired,
    requires: str = STAGES.offer,
) -> DataFrame:
    """Return the candidates who reached `stage` but have no event for its prerequisite, `requires`."""
    return funnel.missing_prerequisite(Store(spark, store_dir).events, stage, requires)


def candidates_lacking(
    spark: SparkSession, store_dir: str, column: str = "owner"
) -> DataFrame:
    """Return the applications where `column` is null, empty or only spaces."""
    return cleaning.filter_blanks(
        Store(spark, store_dir).candidates, column, keep_blank=True
    )


def normalized_candidates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return all applications with the normalised text used for comparisons during cleaning."""
    return cleaning.normalize_text(
        Store(spark, store_dir).candidates, cleaning.CANDIDATE_TEXT_COLUMNS
    )


def first_applications(
    spark: SparkSession, store_dir: str, keys: Sequence[str] = cleaning.IDENTITY_COLUMNS
) -> DataFrame:
    """Deduplicate applications on the raw values of `keys`, keeping the lowest id."""
    return cleaning.dedup_keep_first(Store(spark, store_dir).candidates, keys)
