"""Hiring demand and supply metrics: openings, applications and time to hire."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    try_divide,
    zeroifnull,
)

from hirelens.frames import union_all, filter_valid_times
from hirelens.functions.text import normalize_string
from hirelens.functions.times import (
    SECONDS_PER_DAY,
    parse_epoch_seconds,
    to_epoch_seconds,
)
from hirelens.operators.events import (
    find_hot_candidates,
    entries,
    stage_filter,
    with_stage_flag,
)
from hirelens.operators.kpis import OPEN_STATUS
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.scale.percentiles import exact_percentiles
from hirelens.scale.timeline import as_of_join
from hirelens.sources.scratch import materialize
from hirelens.stages import STAGES, StageModel


def role_fill_status(
    roles: DataFrame,
    candidates: DataFrame,
    events: DataFrame,
    as_of: date,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return total, open and overdue openings, headcount, applicants, hires and fill rate per role name."""
    is_open = col("status") == OPEN_STATUS
    demand = roles.select(
        normalize_string("role_name").alias("role_name"),
        greatest("headcount", lit(0)).alias("wanted"),
        is_open.alias("is_open"),
        (
            is_open
            & (parse_epoch_seconds("target_close_date") < to_epoch_seconds(as_of))
        ).alias("is_overdue"),
    )
    applicants = candidates.select(
        "candidate_id", normalize_string("target_role").alias("role_name")
    )
    supply = with_stage_flag(applicants, events, "hired", stages.hired)
    per_role = (
        union_all(demand, supply).filter(col("role_name") != "").groupBy("role_name")
    )
    totals = per_role.agg(
        count("wanted").alias("n_openings"),
        zeroifnull(F.sum("wanted")).alias("headcount"),
        count_if("is_open").alias("n_open"),
        count_if("is_overdue").alias("n_overdue"),
        count("hired").alias("n_candidates"),
        count_if("hired").alias("n_hired"),
    )
    return totals.withColumn("fill_rate", try_divide("n_hired", "headcount"))


def _first_hires(
    applications: DataFrame, events: DataFrame, stages: StageModel
) -> DataFrame:
    """Return applications with a hire at or after `applied`, adding the earliest such time as `hired_at`."""
    hires = stage_filter(events, [stages.hired])
    hire_times = entries(hires).select("candidate_id", "event_id", "entered")
    matched = salted_lookup_join(
        hire_times,
        applications,
        ["candidate_id"],
        "event_id",
        hot=find_hot_candidates(hires),
    )
    valid_hires = matched.filter(col("entered") >= col("applied"))
    return valid_hires.groupBy(applications.columns).agg(
        F.min("entered").alias("hired_at")
    )


def time_to_hire(
    candidates: DataFrame, events: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Return the mean, exact median and exact 90th percentile of days from application to hire per role and channel."""
    group_columns = ["target_role", "source_channel"]
    applications = filter_valid_times(candidates, applied="applied_at").select(
        "candidate_id",
        "applied",
        *(normalize_string(name).alias(name) for name in group_columns),
    )
    hires = _first_hires(applications, events, stages).withColumn(
        "wait", col("hired_at") - col("applied")
    )
    return exact_percentiles(
        hires, group_columns, "wait", {"median": 0.5, "p90": 0.9}
    ).select(
        *group_columns,
        col("n").alias("n_hired"),
        (col("mean") / SECONDS_PER_DAY).alias("avg_days"),
        (col("median") / SECONDS_PER_DAY).alias("median_days"),
        (col("p90") / SECONDS_PER_DAY).alias("p90_days"),
    )


def opening_time_to_fill(
    roles: DataFrame,
    candidates: DataFrame,
    events: DataFrame,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return each opening's applicant count, hire count and days from open date to first hire.

    An application is attributed to the latest opening for its role that opened at or before the application time.
    """
    with_role = candidates.withColumn("role", normalize_string("target_role")).filter(
        col("role") != ""
    )
    applications = filter_valid_times(with_role, applied="applied_at").select(
        "candidate_id", "role", "applied"
    )
    openings = filter_valid_times(roles, applied="open_date").withColumn(
        "role", normalize_string("role_name")
    )
    openings = openings.select("role", "applied", "role_id")

    # Match hires and applications to openings in the same as-of join to avoid joining them afterwards.
    combined = union_all(
        applications, materialize(_first_hires(applications, events, stages))
    )
    matched = as_of_join(
        combined,
        openings,
        ["role"],
        "applied",
        "candidate_id",
        HotGroups.find(with_role, ["role"]),
    )
    opening_stats = matched.groupBy("match.role_id").agg(
        count_if(isnull("hired_at")).alias("n_candidates"),
        count("hired_at").alias("n_hired"),
        (F.min(col("hired_at") - col("match.applied")) / SECONDS_PER_DAY).alias(
            "days_to_first_hire"
        ),
    )
    return (
        roles.select("role_id")
        .join(opening_stats, "role_id", "left")
        .fillna(0, ["n_candidates", "n_hired"])
    )
