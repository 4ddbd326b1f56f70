"""Streaming versions of the event reports.

Streaming state tracks the steps each candidate has reached, and each batch updates the stored report incrementally.
The cost of a batch therefore depends on its own events rather than on the size of the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, lit

from hirelens.frames import sum_by_key, create_empty_df
from hirelens.functions.times import format_week_label, week_number
from hirelens.operators import funnel
from hirelens.operators.events import bucket_events_by_date, latest_stage
from hirelens.schemas import STAGE_EVENTS
from hirelens.sources.store import Store
from hirelens.stages import STAGES, StageModel, Step
from hirelens.streaming.firsts import FirstOccurrenceTracker
from hirelens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    prune_by_batch_keys,
)


def current_stage(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each candidate's latest event and event count."""
    job = StreamJob(spark, "current_stage", inbox_dir, out_dir, pace)
    latest = latest_stage(job.source(STAGE_EVENTS))
    table = job.table("candidates", latest.schema, ["candidate_id"])
    job.run(latest, table.merge)
    return table.read()


def weekly_metrics(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Maintain the weekly report with exact counts, including late events."""
    job = StreamJob(spark, "weekly_metrics", inbox_dir, out_dir, pace)
    entries = bucket_events_by_date(job.source(STAGE_EVENTS), stages).withColumn(
        "week", week_number("entered_date")
    )
    tracker = _first_entry_tracker(["week", "candidate_id"], stages.steps)
    report = job.table(
        "report",
        funnel.weekly_metrics(
            create_empty_df(spark, STAGE_EVENTS.schema), stages
        ).schema,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = tracker.within(batch).groupBy("week")
        deltas = deltas.agg(
            *(count_if(step.name).alias(step.name) for step in stages.steps)
        )
        deltas = deltas.withColumn("year_week", format_week_label("week")).drop("week")
        report.replace(
            sum_by_key(["year_week"], report.read(before=batch_id), deltas), batch_id
        )

    job.run(tracker.track(entries), write_batch)
    return report.read().orderBy("year_week")


def role_funnel(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Maintain funnel metrics per role.

    Each step is attributed to the candidate's role in the inbox store at the time the step is first reached.
    """
    job = StreamJob(spark, "role_funnel", inbox_dir, out_dir, pace)
    store = Store(spark, inbox_dir)
    tracker = _first_entry_tracker(
        ["candidate_id"], stages.funnel, is_newcomer=lit(True)
    )
    has_first_entry = greatest("is_newcomer", *(step.name for step in stages.funnel))
    empty_events = create_empty_df(spark, STAGE_EVENTS.schema)
    report = job.table(
        "report",
        funnel.role_funnel_metrics(
            empty_events, store.candidates, stages=stages
        ).schema,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first_entries = job.hold(tracker.within(batch).filter(has_first_entry))
        deltas = funnel.with_group_column(
            first_entries,
            prune_by_batch_keys(store.candidates, first_entries, "candidate_id"),
        ).groupBy("target_role")
        deltas = deltas.agg(
            *(count_if(step.name).alias(f"n_{step.name}") for step in stages.funnel)
        )
        counts = sum_by_key(
            ["target_role"], report.read(before=batch_id).select(deltas.columns), deltas
        )
        report.replace(funnel.with_conversion_rates(counts, stages=stages), batch_id)

    job.run(tracker.track(job.source(STAGE_EVENTS)), write_batch)
    return funnel.order_by_funnel_size(report.read(), stages=stages)


def _first_entry_tracker(
    keys: Sequence[str], steps: Sequence[Step], **extra_conditions: Column
) -> FirstOccurrenceTracker:
    return FirstOccurrenceTracker(
        keys,
        {step.name: col("stage_name").isin(*step.labels) for step in steps}
        | extra_conditions,
    )
