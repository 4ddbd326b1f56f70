"""Streaming jobs over the event feed: ingestion, data quality monitoring and stale-stage alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
    window,
)

from hirelens.frames import sum_by_key, create_small_df, union_all
from hirelens.functions.text import is_blank, is_present, normalize_string
from hirelens.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_epoch_seconds,
)
from hirelens.operators.changes import get_latest_messages
from hirelens.operators.hygiene import has_date_issue, has_invalid_label
from hirelens.schemas import EVENT_FEED, INTEGER, schema_of
from hirelens.sources.versioned import DELETED
from hirelens.stages import STAGES, StageModel
from hirelens.streaming.firsts import FirstOccurrenceTracker
from hirelens.streaming.runner import AVAILABLE_NOW, BatchWriter, Pace, StreamJob

ACCEPTED = "accepted"

_MICROS_PER_SECOND = 1_000_000


def event_ingest(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Deduplicate messages, normalize stage labels and append each to the `accepted` or `quarantine` table.

    Returns each message's validation verdict and whether it arrived more than an hour after the change.
    """
    job = StreamJob(spark, "event_ingest", inbox_dir, out_dir, pace)
    validated = _with_verdict(job.source(EVENT_FEED), stages)
    accepted = job.table("accepted", validated.schema)
    quarantine = job.table("quarantine", validated.schema)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        messages = job.hold(messages)
        accepted.merge(messages.filter(col("verdict") == ACCEPTED), batch_id)
        quarantine.merge(messages.filter(col("verdict") != ACCEPTED), batch_id)

    _run_deduplicated_stream(job, validated, write_batch)
    stored = union_all(accepted.read(), quarantine.read())
    return stored.select(
        "message_id", "event_id", "candidate_id", "stage_name", "verdict", "is_late"
    )


def _with_verdict(messages: DataFrame, stages: StageModel) -> DataFrame:
    verdict = (
        when(isnull("event_id") | isnull("candidate_id"), "missing_id")
        .when(has_invalid_label(stages), "invalid_stage")
        .otherwise(ACCEPTED)
    )
    is_late = (
        unix_micros("received_at") - unix_micros("changed_at")
        > SECONDS_PER_HOUR * _MICROS_PER_SECOND
    )
    cleaned = messages.withColumn("stage_name", normalize_string("stage_name"))
    return cleaned.withColumns({"verdict": verdict, "is_late": is_late})


def _run_deduplicated_stream(
    job: StreamJob, messages: DataFrame, write_batch: BatchWriter
) -> None:
    """Run the stream, deduplicating by `message_id` within and across batches."""
    tracker = FirstOccurrenceTracker(["message_id"], {"is_new": lit(True)})
    tracked = tracker.track(
        messages, keep=[name for name in messages.columns if name != "message_id"]
    )
    job.run(
        tracked,
        lambda batch, batch_id: write_batch(
            tracker.within(batch).filter("is_new").drop("is_new"), batch_id
        ),
    )


def hygiene_monitor(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Count messages with data quality issues in 24-hour windows that slide every six hours from midnight UTC."""
    job = StreamJob(spark, "hygiene_monitor", inbox_dir, out_dir, pace)
    quality_checks = {
        "n_missing_owner": is_blank("owner"),
        "n_invalid_labels": has_invalid_label(stages),
        "n_date_issues": has_date_issue(stages),
    }
    checked = (
        job.source(EVENT_FEED)
        .withColumns(quality_checks)
        .select("message_id", "changed_at", *quality_checks)
    )

    def count_by_window(messages: DataFrame) -> DataFrame:
        windows = messages.groupBy(
            window("changed_at", "24 hours", "6 hours")["start"].alias("window_start")
        )
        return windows.agg(
            count("*").alias("n_messages"),
            *(count_if(name).alias(name) for name in quality_checks),
        )

    table = job.table("windows", count_by_window(checked).schema)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        table.replace(
            sum_by_key(
                ["window_start"], table.read(before=batch_id), count_by_window(messages)
            ),
            batch_id,
        )

    _run_deduplicated_stream(job, checked, write_batch)
    return table.read()


def stale_alerts(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Alert on events whose time in stage exceeds the threshold, retracting alerts on correction or deletion.

    The event-time clock is the latest `changed_at` seen. Open events within the threshold are stored in a separate
    table, so they can trigger an alert without a further message. Each batch writes only the events that changed or
    became stale; the duration of an open alert is derived from the stored clock.
    """
    job = StreamJob(spark, "stale_alerts", inbox_dir, out_dir, pace)
    can_alert = ~col("is_deleted") & col("stage_name").isin(*stages.active)
    messages = job.source(EVENT_FEED).select(
        # Also emit every message under a null key, whose latest message then provides the event-time clock.
        explode(array("event_id", lit(None))).alias("event_id"),
        "changed_at",
        "message_id",
        "candidate_id",
        "stage_name",
        when(can_alert, parse_epoch_seconds("entered_stage_at")).alias("entered"),
        parse_epoch_seconds("exited_stage_at").alias("exited"),
        (~is_present("exited_stage_at")).alias("is_open"),
    )
    latest_events = get_latest_messages(messages, ["event_id"])
    pending = job.table("waiting_stays", latest_events.schema, ["event_id"])
    alerts = job.table("alerts", latest_events.schema, ["event_id"])
    clock_table = job.table("clock", schema_of(clock=INTEGER))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = job.hold(batch)
        clock = batch.agg(F.max(unix_micros("changed_at"))).first()[0]
        if clock is None:
            return
        changed = batch.filter(isnotnull("event_id"))
        threshold_micros = stages.stale_after_seconds * _MICROS_PER_SECOND
        is_stale = coalesce(_micros_in_stage(clock) > threshold_micros, lit(False))
        newly_stale = pending.read(before=batch_id).filter(
            col("entered") < -((threshold_micros - clock) // _MICROS_PER_SECOND)
        )
        updates = job.hold(
            union_all(changed, newly_stale.join(changed, "event_id", "left_anti")),
            "reviewed",
        )
        alerts.merge(updates.withColumn(DELETED, ~is_stale), batch_id)
        pending.merge(
            updates.withColumn(DELETED, is_stale | ~col("is_open") | isnull("entered")),
            batch_id,
        )
        clock_table.replace(
            create_small_df(spark, [{"clock": clock}], clock_table.schema), batch_id
        )

    job.run(latest_events, write_batch)
    days = _micros_in_stage(clock_table.read().agg(F.max("clock")).first()[0]) / (
        SECONDS_PER_DAY * _MICROS_PER_SECOND
    )
    return alerts.read().select(
        "event_id", "candidate_id", "stage_name", "is_open", days.alias("days_in_stage")
    )


def _micros_in_stage(clock: int | None) -> Column:
    end = when(col("is_open"), lit(clock)).otherwise(col("exited") * _MICROS_PER_SECOND)
    return end - col("entered") * _MICROS_PER_SECOND
