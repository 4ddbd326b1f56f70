"""Data retention: identify inactive candidates whose data must be purged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from hirelens.frames import union_all
from hirelens.functions.times import (
    parse_epoch_seconds,
    to_epoch_seconds,
    seconds_to_timestamp,
)
from hirelens.stages import STAGES, StageModel


def expiry_decisions(
    candidates: DataFrame,
    events: DataFrame,
    scorecards: DataFrame,
    cutoff: date,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return each candidate's `last_activity_at`, `purged` flag and counts of rows that would be removed.

    Last activity is the latest parseable timestamp across their application, events and scorecards. Candidates are
    purged if it is before `cutoff` and they were never hired. Those with no parseable timestamp are retained.
    """
    last_event_time = greatest(
        parse_epoch_seconds("entered_stage_at"), parse_epoch_seconds("exited_stage_at")
    )
    is_hire = col("stage_name").eqNullSafe(stages.hired).alias("is_hire")
    activities = union_all(
        candidates.select(
            "candidate_id",
            parse_epoch_seconds("applied_at").alias("at"),
            lit(True).alias("is_known"),
        ),
        events.select("candidate_id", last_event_time.alias("at"), is_hire),
        scorecards.select(
            "candidate_id",
            parse_epoch_seconds("submitted_at").alias("at"),
            lit(True).alias("is_score"),
        ),
    )
    should_purge = coalesce(F.max("at") < to_epoch_seconds(cutoff), lit(False)) & (
        count_if("is_hire") == 0
    )
    decisions = activities.groupBy("candidate_id").agg(
        bool_or("is_known").alias("is_known"),
        seconds_to_timestamp(F.max("at")).alias("last_activity_at"),
        should_purge.alias("purged"),
        when(should_purge, count("is_hire")).otherwise(0).alias("n_events_removed"),
        when(should_purge, count("is_score"))
        .otherwise(0)
        .alias("n_scorecards_removed"),
    )
    return decisions.filter("is_known").drop("is_known")
