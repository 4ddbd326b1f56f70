"""Applications over time: weekly series and monthly cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from hirelens.frames import union_all, filter_valid_times
from hirelens.functions.labels import step_position
from hirelens.functions.text import normalize_string
from hirelens.functions.times import SECONDS_PER_DAY, seconds_to_date, week_start
from hirelens.operators.events import find_hot_candidates, entries
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.stages import STAGES, StageModel

HORIZON_DAYS = (14, 30, 60, 90)
COHORT_STEPS = ("screen", "interview", "offer", "hired")


def weekly_application_trend(candidates: DataFrame) -> DataFrame:
    """Return gap-filled weekly application counts per role, with weekly change, moving average and running total.

    The windows run over one row per role and week, so partition size is bounded by the date range.
    """
    applications = filter_valid_times(candidates, applied="applied_at").select(
        normalize_string("target_role").alias("target_role"),
        week_start(seconds_to_date("applied")).alias("week"),
    )
    weekly_counts = (
        applications.filter(col("target_role") != "")
        .groupBy("target_role", "week")
        .count()
    )

    fill_end = lead("week").over(Window.partitionBy("target_role").orderBy("week")) - 7
    week_range = sequence("week", coalesce(fill_end, "week"), expr("INTERVAL 7 DAYS"))
    weeks = weekly_counts.withColumn("weeks", week_range).withColumn(
        "week_start", explode("weeks")
    )
    count = when(col("week_start") == col("week"), col("count")).otherwise(0)
    weeks = weeks.select("target_role", "week_start", count.alias("n_applications"))

    role_window = Window.partitionBy("target_role").orderBy("week_start")
    return weeks.withColumns(
        {
            "weekly_change": col("n_applications")
            - lag("n_applications").over(role_window),
            "avg_4_weeks": avg("n_applications").over(role_window.rowsBetween(-3, 0)),
            "running_total": F.sum("n_applications").over(role_window),
        }
    )


def cohort_funnel(
    candidates: DataFrame,
    events: DataFrame,
    horizons: Sequence[int] = HORIZON_DAYS,
    step_names: Sequence[str] = COHORT_STEPS,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Count the candidates who reached each step within each horizon (in days), by application month."""
    steps = [step for step in stages.steps if step.name in step_names]
    cohorts = filter_valid_times(candidates, applied="applied_at").select(
        "candidate_id",
        "applied",
        trunc(seconds_to_date("applied"), "month").alias("cohort_month"),
    )
    step_entries = entries(
        events, [label for step in steps for label in step.labels]
    ).select(
        "candidate_id",
        "event_id",
        "entered",
        step_position("stage_name", steps).alias("step"),
    )
    step_entries = salted_lookup_join(
        step_entries,
        cohorts,
        ["candidate_id"],
        "event_id",
        hot=find_hot_candidates(events),
    )
    elapsed = col("entered") - col("applied")
    time_to_step = step_entries.filter(elapsed >= 0).groupBy(
        "candidate_id", "cohort_month"
    )
    time_to_step = time_to_step.agg(
        *(
            F.min(when(col("step") == i, elapsed)).alias(step.name)
            for i, step in enumerate(steps)
        )
    )

    cohort_sizes = cohorts.groupBy("cohort_month").count()
    by_horizon = union_all(time_to_step, cohort_sizes).withColumn(
        "horizon_days", explode(lit(list(horizons)))
    )
    horizon_seconds = col("horizon_days").cast("long") * SECONDS_PER_DAY
    return by_horizon.groupBy("cohort_month", "horizon_days").agg(
        F.sum("count").alias("n_candidates"),
        *(
            count_if(col(step.name) <= horizon_seconds).alias(f"n_{step.name}")
            for step in steps
        ),
    )
