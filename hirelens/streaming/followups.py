"""Streaming jobs that maintain recruiter follow-up lists: duplicate applications and overdue feedback.

A late row can invalidate any number of earlier results. Storing those in one state value would make it grow with
the hottest key, so these jobs keep their history in tables and each batch reads only the relevant rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, isnotnull, lit

from hirelens import defaults
from hirelens.frames import union_all, filter_valid_times
from hirelens.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    seconds_to_timestamp,
)
from hirelens.operators.cleaning import IDENTITY_COLUMNS, normalize_identities
from hirelens.operators.events import entries
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.schemas import CANDIDATES, INTEGER, SCORECARDS, STAGE_EVENTS, schema_of
from hirelens.sources.versioned import DELETED
from hirelens.stages import STAGES, StageModel
from hirelens.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

FEEDBACK_DAYS = 7

_FEEDBACK_WINDOW = FEEDBACK_DAYS * SECONDS_PER_DAY


def duplicate_applications(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag duplicate applications, treating the lowest id seen so far for each identity as the original.

    That id is kept in streaming state. A batch reads the stored tables only when it supersedes an original.
    """
    job = StreamJob(spark, "duplicate_applications", inbox_dir, out_dir, pace)
    applications = normalize_identities(job.source(CANDIDATES))
    totals = applications.groupBy(*IDENTITY_COLUMNS).agg(
        F.min("candidate_id").alias("original_id"), count("*").alias("n_seen")
    )
    originals_table = job.table("originals", applications.schema)
    flags = job.table(
        "flags", schema_of(candidate_id=INTEGER, original_id=INTEGER), ["candidate_id"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = job.hold(batch)
        is_new_original = F.min("candidate_id") == F.min("original_id")
        originals = batch.groupBy(*IDENTITY_COLUMNS).agg(
            F.min("original_id").alias("original_id"),
            (is_new_original & (F.max("n_seen") > count("candidate_id"))).alias(
                "displaces"
            ),
        )
        originals = job.hold(originals, "originals")
        incoming = batch.filter(isnotnull("candidate_id")).select(applications.columns)
        incoming = salted_lookup_join(
            incoming, originals, IDENTITY_COLUMNS, "candidate_id"
        )
        changes = [incoming.filter("candidate_id != original_id")]
        if not (replacements := originals.filter("displaces")).isEmpty():
            superseded = originals_table.read(before=batch_id).join(
                replacements, list(IDENTITY_COLUMNS)
            )
            superseded = job.hold(
                superseded.filter("candidate_id != original_id").select(
                    flags.schema.names
                ),
                "deposed",
            )
            # Remap flags that reference a superseded original to its replacement.
            id_mapping = superseded.toDF("original_id", "heir_id")
            flags_to_remap = salted_lookup_join(
                flags.read(before=batch_id), id_mapping, ["original_id"], "candidate_id"
            )
            changes += [
                superseded,
                flags_to_remap.withColumn("original_id", col("heir_id")),
            ]
        flags.merge(union_all(*changes).select(flags.schema.names).distinct(), batch_id)
        originals_table.merge(incoming.filter("candidate_id = original_id"), batch_id)

    job.run(union_all(applications, totals), write_batch)
    return flags.read()


def overdue_feedback(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: date = defaults.AS_OF,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Track panels with no scorecard within seven days of stage entry, and return those due by `as_of`.

    A scorecard submitted on time resolves its panels no matter how late it arrives. Panels and feedback are
    partitioned by seven-day period, and each batch reads only its own and adjacent periods.
    """
    job = StreamJob(spark, "overdue_feedback", inbox_dir, out_dir, pace)
    panels = entries(job.source(STAGE_EVENTS), [stages.panel]).select(
        "event_id",
        "candidate_id",
        "owner",
        seconds_to_timestamp(col("entered") + _FEEDBACK_WINDOW).alias("due_at"),
        "entered",
    )
    panels = panels.withColumn("period", floor(col("entered") / _FEEDBACK_WINDOW))
    submissions = filter_valid_times(
        job.source(SCORECARDS), submitted="submitted_at"
    ).select("candidate_id", "submitted")
    pending_table = job.table(
        "unanswered_panels", panels.schema, ["period", "event_id"], by="period"
    )
    feedback_table = job.table(
        "feedback", _feedback_periods(submissions).schema, by="period"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = job.hold(batch)
        new_panels = incoming.filter(isnotnull("entered"))
        new_feedback = job.hold(
            _feedback_periods(incoming.filter(isnotnull("submitted"))), "feedback"
        )
        feedback_table.merge(new_feedback, batch_id)
        pending = _filter_by_periods(
            pending_table.read(before=batch_id), new_feedback, also=-1
        )
        known_feedback = union_all(
            _filter_by_periods(
                feedback_table.read(before=batch_id), new_panels, also=1
            ),
            new_feedback,
        )
        resolved = union_all(
            _panels_with_timely_feedback(new_panels, known_feedback),
            _panels_with_timely_feedback(pending, new_feedback),
        ).distinct()
        changes = new_panels.join(
            resolved.withColumn(DELETED, lit(True)), pending_table.keys, "full"
        )
        pending_table.merge(changes.fillna(False, DELETED), batch_id)

    job.run(union_all(panels, submissions), write_batch)
    return (
        pending_table.read()
        .filter(col("entered") <= to_epoch_seconds(as_of) - _FEEDBACK_WINDOW)
        .drop("entered", "period")
    )


def _filter_by_periods(stored: DataFrame, batch: DataFrame, also: int) -> DataFrame:
    """Filter `stored` to the periods in `batch`, plus those periods offset by `also`.

    The number of periods is bounded by the date range, so they are safe to collect.
    """
    periods = {
        row["period"] + offset
        for row in batch.select("period").distinct().collect()
        for offset in (0, also)
    }
    return stored.filter(col("period").isin(sorted(periods)))


def _feedback_periods(submissions: DataFrame) -> DataFrame:
    """Return each candidate's `first` and `last` submission time per `period`, which is one feedback window long."""
    per_period = submissions.groupBy(
        "candidate_id", floor(col("submitted") / _FEEDBACK_WINDOW).alias("period")
    )
    return per_period.agg(
        F.min("submitted").alias("first"), F.max("submitted").alias("last")
    )


def _panels_with_timely_feedback(panels: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the `period` and `event_id` of panels that received feedback on time.

    A feedback window spans the end of one period and the start of the next. If it contains any submission, it must
    contain the last of the earlier period or the first of the later one.
    """
    entered = col("entered")
    due = col("entered") + _FEEDBACK_WINDOW
    panel_periods = panels.withColumn(
        "period",
        explode(
            array(floor(entered / _FEEDBACK_WINDOW), floor(due / _FEEDBACK_WINDOW))
        ),
    )
    joined = salted_lookup_join(
        panel_periods, periods, ["candidate_id", "period"], "event_id"
    )
    on_time = joined.filter(
        col("last").between(entered, due) | col("first").between(entered, due)
    )
    return on_time.select(floor(entered / _FEEDBACK_WINDOW).alias("period"), "event_id")
