"""Time in stage: how long stays last, and which ones lasted too long."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from hirelens.frames import union_all, with_columns_computed_once
from hirelens.functions.numbers import mean_days
from hirelens.functions.text import is_present
from hirelens.functions.times import (
    SECONDS_PER_DAY,
    seconds_to_epoch_day,
    parse_epoch_seconds,
    to_epoch_seconds,
    seconds_between,
)
from hirelens.operators.events import get_active_stays, get_closed_stays, entries
from hirelens.scale.percentiles import exact_percentiles
from hirelens.stages import STAGES, StageModel

STAY_PERCENTILES = {
    "p25_days": 0.25,
    "median_days": 0.5,
    "p75_days": 0.75,
    "p90_days": 0.9,
    "p99_days": 0.99,
}


def is_waiting_label(stages: StageModel = STAGES) -> Column:
    """Neither terminal nor marked invalid. Unknown and padded labels pass, each as a stage of its own."""
    return ~col("stage_name").isin(*stages.terminal, stages.invalid_mark)


def stage_intervals(
    events: DataFrame, positive_only: bool = False, stages: StageModel = STAGES
) -> DataFrame:
    """Finished stays with their signed `duration_days`, which is null if a time is present but unreadable."""
    stays = _filter_finished_stays(events, stages)
    if positive_only:
        stays = stays.filter(col("seconds") > 0)
    duration = (col("seconds") / SECONDS_PER_DAY).alias("duration_days")
    return stays.select(
        "candidate_id", "stage_name", "entered_stage_at", "exited_stage_at", duration
    )


def _filter_finished_stays(events: DataFrame, stages: StageModel) -> DataFrame:
    kept = events.filter(
        is_waiting_label(stages)
        & is_present("entered_stage_at")
        & is_present("exited_stage_at")
    )
    return with_columns_computed_once(
        kept, seconds=seconds_between("entered_stage_at", "exited_stage_at")
    )


def _compute_stage_averages(events: DataFrame, stages: StageModel) -> DataFrame:
    per_stage = _filter_finished_stays(events, stages).groupBy("stage_name")
    return per_stage.agg(
        count("*").alias("n_events"),
        F.round(mean_days("seconds"), 2).alias("avg_days_in_stage"),
        F.round(F.min("seconds") / SECONDS_PER_DAY, 2).alias("min_days"),
        F.round(F.max("seconds") / SECONDS_PER_DAY, 2).alias("max_days"),
    )


def _find_stale_stays(events: DataFrame, stages: StageModel) -> DataFrame:
    stale = stage_intervals(events, stages=stages).filter(
        col("duration_days") > stages.stale_after_days
    )
    rounded = F.round("duration_days", 2).alias("duration_days")
    # A sort reads its input twice. Behind a shuffle, that is the few stale stays instead of all events.
    return stale.select(
        "candidate_id", "stage_name", rounded, "entered_stage_at", "exited_stage_at"
    ).hint("rebalance")


def stage_metrics(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Per label: finished stays and their mean, shortest and longest length. Zero and negative stays count."""
    return _compute_stage_averages(events, stages).orderBy("stage_name")


def stale_intervals(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Every finished stay over the limit, by stage and longest first. The limit applies before rounding."""
    return sort_stale_stays(_find_stale_stays(events, stages))


def sort_stale_stays(stale_stays: DataFrame) -> DataFrame:
    # Without the last two keys, the sort could not divide a stage's equally long stays among tasks.
    return stale_stays.orderBy(
        "stage_name", desc("duration_days"), "candidate_id", "entered_stage_at"
    )


def aggregate_stays(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """What both aging reports need, from one reading of the times.

    Each `stale` stay has a row of its own, and all other finished stays of a label share one.
    """
    stay = struct("event_id", "candidate_id", "entered_stage_at", "exited_stage_at")
    stale = when(col("seconds") > stages.stale_after_seconds, stay).alias("stale")
    return (
        _filter_finished_stays(events, stages)
        .groupBy("stage_name", stale)
        .agg(
            count("*").alias("n_events"),
            count("seconds").alias("n_timed"),
            F.sum(col("seconds").cast("double")).alias("total"),
            F.min("seconds").alias("shortest"),
            F.max("seconds").alias("longest"),
        )
    )


def stage_metrics_of(totals: DataFrame) -> DataFrame:
    """`stage_metrics` from the `stay_totals`."""
    per_stage = totals.groupBy("stage_name").agg(
        F.sum("n_events").alias("n_events"),
        F.round(
            try_divide(F.sum("total"), F.sum("n_timed") * SECONDS_PER_DAY), 2
        ).alias("avg_days_in_stage"),
        F.round(F.min("shortest") / SECONDS_PER_DAY, 2).alias("min_days"),
        F.round(F.max("longest") / SECONDS_PER_DAY, 2).alias("max_days"),
    )
    return per_stage.orderBy("stage_name")


def extract_stale_stays(totals: DataFrame) -> DataFrame:
    """The rows of `stale_intervals`, unsorted, from the `stay_totals`."""
    stays = totals.filter(isnotnull("stale")).withColumn(
        "repeat", explode(sequence(lit(1), "n_events"))
    )
    rounded = F.round(col("longest") / SECONDS_PER_DAY, 2).alias("duration_days")
    return stays.select(
        "stale.candidate_id",
        "stage_name",
        rounded,
        "stale.entered_stage_at",
        "stale.exited_stage_at",
    )


def stage_aging(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """`stage_metrics` as section STAGE_AVG above `stale_intervals` as section STALE, in the same columns.

    In a STALE row, `n_events` holds the candidate's id and `avg_days_in_stage` the length of that one stay.
    """
    averages = _compute_stage_averages(events, stages).select(
        lit("STAGE_AVG").alias("section"), "*"
    )
    stale = _find_stale_stays(events, stages).select(
        lit("STALE").alias("section"),
        "stage_name",
        col("candidate_id").alias("n_events"),
        col("duration_days").alias("avg_days_in_stage"),
    )
    return union_all(averages, stale).orderBy(
        "section", "stage_name", desc("avg_days_in_stage"), "n_events"
    )


def stage_duration_percentiles(
    events: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Exact percentiles of time in each stage, which show the slow tail that a mean hides."""
    stays = get_closed_stays(events.filter(is_waiting_label(stages)))
    found = exact_percentiles(stays, ["stage_name"], "seconds", STAY_PERCENTILES)
    days = ((col(name) / SECONDS_PER_DAY).alias(name) for name in STAY_PERCENTILES)
    return found.select("stage_name", col("n").alias("n_stays"), *days)


def open_stay_aging(
    events: DataFrame, as_of: date, stages: StageModel = STAGES
) -> DataFrame:
    """Candidates whose latest event at `as_of` is an active stay that is still open and over the limit."""
    now = to_epoch_seconds(as_of)
    event = struct("entered", "event_id", "stage_name", "owner", "exited_stage_at")
    begun = entries(events).filter(col("entered") <= now)
    latest = (
        begun.groupBy("candidate_id")
        .agg(F.max(event).alias("event"))
        .select("candidate_id", "event.*")
    )
    waited = now - col("entered")
    is_open = ~is_present("exited_stage_at") | (
        parse_epoch_seconds("exited_stage_at") > now
    )
    waiting = latest.filter(
        col("stage_name").isin(*stages.active) & (waited > stages.stale_after_seconds)
    )
    return waiting.filter(is_open).select(
        "candidate_id",
        "event_id",
        "stage_name",
        "owner",
        (waited / SECONDS_PER_DAY).alias("days_waiting"),
    )


def stage_survival(
    events: DataFrame, as_of: date, stages: StageModel = STAGES
) -> DataFrame:
    """Kaplan-Meier curves: the chance of still waiting in a stage after each whole number of days.

    Stays that are unfinished at `as_of` are at risk for as long as they have lasted. The windows run over
    one row per stage and length, which the calendar bounds.
    """
    now = to_epoch_seconds(as_of)
    entered = col("entered")
    exited = col("exited")
    stays = get_active_stays(events, stages).filter(
        (entered < now) & (col("is_open") | (exited >= entered))
    )
    length = seconds_to_epoch_day(least(exited, lit(now)) - entered)
    lengths = stays.groupBy("stage_name", length.alias("stay_days")).agg(
        count("*").alias("n_stays"), count_if(exited <= now).alias("n_ended")
    )
    stage = Window.partitionBy("stage_name")
    at_risk = lengths.withColumn(
        "n_at_risk", F.sum("n_stays").over(stage.orderBy(desc("stay_days")))
    )
    survival = product(1 - col("n_ended") / col("n_at_risk")).over(
        stage.orderBy("stay_days")
    )
    return at_risk.filter(col("n_ended") > 0).select(
        "stage_name", "stay_days", "n_at_risk", "n_ended", survival.alias("survival")
    )
