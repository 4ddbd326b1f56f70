"""Stage event filters and per-candidate views used to build the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from hirelens.frames import (
    filter_valid_times,
    with_columns_computed_once,
    with_epoch_seconds,
)
from hirelens.functions.text import is_present
from hirelens.functions.times import (
    SECONDS_PER_DAY,
    parse_epoch_seconds,
    parse_time,
    year_week,
)
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.stages import STAGES, StageModel

_MAX_TIME_SENTINEL = 2**62


def stage_filter(
    events: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep events whose exact stage label is in `include` (if given) and not in `exclude`."""
    if include:
        events = events.filter(col("stage_name").isin(*include))
    if exclude:
        events = events.filter(~col("stage_name").isin(*exclude))
    return events


def get_candidates_in_stages(events: DataFrame, *labels: str) -> DataFrame:
    """Return the distinct ids of candidates with an event matching any of `labels`."""
    return stage_filter(events, labels).select("candidate_id").distinct()


def with_stage_flag(
    candidates: DataFrame, events: DataFrame, flag_name: str, *labels: str
) -> DataFrame:
    """Add a boolean flag for candidates with an event matching any of `labels`. Expects one row per candidate."""
    matched = get_candidates_in_stages(events, *labels).withColumn(flag_name, lit(True))
    return candidates.join(matched, "candidate_id", "left").withColumn(
        flag_name, isnotnull(flag_name)
    )


def entries(events: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Return events with a parseable entry time as `entered` (epoch seconds), optionally filtered by `labels`."""
    return filter_valid_times(stage_filter(events, labels), entered="entered_stage_at")


def get_closed_stays(events: DataFrame) -> DataFrame:
    """Return events with parseable `entered` and `exited` times, and the signed `seconds` between them."""
    parsed = filter_valid_times(
        events, entered="entered_stage_at", exited="exited_stage_at"
    )
    return parsed.filter(is_present("exited_stage_at")).withColumn(
        "seconds", col("exited") - col("entered")
    )


def get_active_stays(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return the `entries` for active stages, adding `exited` (null if unparseable) and `is_open` (no exit time)."""
    parsed = with_epoch_seconds(
        entries(events, stages.active), exited="exited_stage_at"
    )
    return parsed.withColumn("is_open", ~is_present("exited_stage_at"))


def bucket_events_by_date(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return the weekly report's events with their date and week, both null if the entry time is unparseable."""
    filtered = stage_filter(events, exclude=[stages.invalid_mark]).filter(
        is_present("entered_stage_at")
    )
    parsed = with_columns_computed_once(
        filtered, entered_date=parse_time("entered_stage_at").cast("date")
    )
    return parsed.select(
        "candidate_id",
        "stage_name",
        "entered_date",
        year_week("entered_date").alias("year_week"),
    )


def find_hot_candidates(events: DataFrame) -> HotGroups:
    """Find hot keys: candidates with too many rows for a single task. Reads only the id column."""
    return HotGroups.find(events, ["candidate_id"])


def events_with_role(
    events: DataFrame, candidates: DataFrame, columns: Sequence[str] = ("target_role",)
) -> DataFrame:
    """Enrich events with the candidate's role or other `columns`, dropping events with no matching candidate."""
    return salted_lookup_join(
        events,
        candidates.select("candidate_id", *columns),
        ["candidate_id"],
        "event_id",
    )


def event_facts(
    events: DataFrame, candidates: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Build a typed event fact table with the candidate's role and channel, calendar buckets and duration."""
    filtered = stage_filter(events, exclude=[stages.invalid_mark])
    parsed = with_columns_computed_once(
        filtered,
        entered_at=parse_time("entered_stage_at"),
        exited_at=parse_time("exited_stage_at"),
    )
    profiles = candidates.select("candidate_id", "target_role", "source_channel")
    facts = salted_lookup_join(
        parsed, profiles, ["candidate_id"], "event_id", hot=find_hot_candidates(events)
    )
    entered_date = col("entered_at").cast("date")
    return facts.select(
        "event_id",
        "candidate_id",
        "stage_name",
        "owner",
        "target_role",
        "source_channel",
        "entered_at",
        "exited_at",
        entered_date.alias("entered_date"),
        year_week(entered_date).alias("year_week"),
        ((col("exited_at") - col("entered_at")).cast("long") / SECONDS_PER_DAY).alias(
            "duration_days"
        ),
    )


def _recency_sort_key() -> Column:
    return coalesce(parse_epoch_seconds("entered_stage_at"), lit(_MAX_TIME_SENTINEL))


def latest_stage(events: DataFrame) -> DataFrame:
    """Return the latest event and event count for each candidate. Also supports streaming DataFrames.

    An event without a parseable entry time counts as the latest. Ties are broken by the higher `event_id`.
    """
    sortable_event = struct(
        _recency_sort_key().alias("recency"),
        "event_id",
        "stage_name",
        "entered_stage_at",
    )
    per_candidate = events.select(
        "candidate_id", sortable_event.alias("event")
    ).groupBy("candidate_id")
    return per_candidate.agg(
        F.max("event").alias("latest"), count("*").alias("n_events")
    ).select(
        "candidate_id",
        "latest.event_id",
        col("latest.stage_name").alias("current_stage"),
        "latest.entered_stage_at",
        "n_events",
    )


def sync_current_stage(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Set `current_stage` to each candidate's latest event label. Candidates without events are unchanged."""
    latest = latest_stage(events).select(
        "candidate_id", col("current_stage").alias("latest_label")
    )
    joined = candidates.join(latest, "candidate_id", "left")
    return joined.withColumn(
        "current_stage", coalesce("latest_label", "current_stage")
    ).drop("latest_label")
