"""Current and monthly dashboard KPIs, computed from the uncleaned tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    month,
    sequence,
    when,
    year,
)

from hirelens.frames import build_long_report, union_all
from hirelens.functions.numbers import rate
from hirelens.functions.times import parse_time, seconds_between
from hirelens.operators.aging import is_waiting_label
from hirelens.operators.events import stage_filter
from hirelens.stages import STAGES, StageModel

# The rows of the KPI report, in the order of the dashboard's cards.
KPI_NAMES = (
    "open_roles",
    "total_candidates",
    "offers",
    "hired",
    "rejected",
    "withdrawn",
    "offer_acceptance_rate",
    "stale_candidates_gt_7d",
    "invalid_stage_events",
    "panel_candidates",
    "scorecard_completion_rate",
)

OPEN_STATUS = "Open"
STALE = "stale_candidates_gt_7d"

_RATE_INPUTS = {
    "offer_acceptance_rate": ("offers", "hired"),
    "scorecard_completion_rate": ("panel_candidates",),
}


def _kpi_stage_labels(stages: StageModel) -> dict[str, str]:
    """Map each KPI that counts the distinct candidates in a stage to that stage's label."""
    return {
        "offers": stages.offer,
        "hired": stages.hired,
        "rejected": stages.rejected,
        "withdrawn": stages.withdrawn,
        "panel_candidates": stages.panel,
    }


def label_conditions(stages: StageModel = STAGES) -> dict[str, Column]:
    return {
        name: col("stage_name") == label
        for name, label in _kpi_stage_labels(stages).items()
    }


def candidate_milestones(
    events: DataFrame, scorecards: DataFrame, **conditions: Column
) -> DataFrame:
    """Flag, per candidate, whether any event meets each condition and whether any scorecard exists (`scored`).

    Aggregating a union of the two tables takes one shuffle, whereas a join would take two and a sort. A milestone
    that was not reached is false or null.
    """
    event_flags = events.select(
        "candidate_id",
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    combined = union_all(
        event_flags, scorecards.select("candidate_id", lit(True).alias("scored"))
    )
    return combined.groupBy("candidate_id").agg(
        *(bool_or(name).alias(name) for name in (*conditions, "scored"))
    )


def kpi_summary(
    roles: DataFrame,
    candidates: DataFrame,
    events: DataFrame,
    scorecards: DataFrame,
    metrics: Sequence[str] = KPI_NAMES,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return a (`metric`, `value`) row for each of `metrics`, reading only the required tables, columns and events."""
    exceeds_threshold = (
        seconds_between("entered_stage_at", "exited_stage_at")
        > stages.stale_after_seconds
    )
    conditions = label_conditions(stages) | {
        STALE: is_waiting_label(stages) & exceeds_threshold
    }
    required = [
        name
        for name in conditions
        if name in metrics
        or any(name in _RATE_INPUTS.get(metric, ()) for metric in metrics)
    ]
    if "scorecard_completion_rate" not in metrics:
        scorecards = scorecards.limit(0)
    relevant_events = events.filter(
        reduce(or_, (conditions[name] for name in required), lit(False))
    )
    invalid_source = (
        stage_filter(events, [stages.invalid_mark]),
        {"invalid_stage_events": count("*")},
    )
    return kpis_from_milestones(
        roles,
        candidates,
        candidate_milestones(relevant_events, scorecards, **conditions),
        [invalid_source],
        metrics,
    )


def kpis_from_milestones(
    roles: DataFrame,
    candidates: DataFrame,
    milestones: DataFrame,
    other_sources: Sequence[tuple[DataFrame, Mapping[str, Column]]],
    metrics: Sequence[str] = KPI_NAMES,
) -> DataFrame:
    """Compute the KPIs from `candidate_milestones` output and additional (DataFrame, aggregates) sources."""
    counts = {name: count_if(name) for name in milestones.columns if name in KPI_NAMES}
    scored_panels = count_if(col("panel_candidates") & col("scored"))
    rates = {
        "offer_acceptance_rate": rate(counts["hired"], counts["offers"]),
        "scorecard_completion_rate": rate(scored_panels, counts["panel_candidates"]),
    }
    sources = [
        (roles, {"open_roles": count_if(col("status") == OPEN_STATUS)}),
        (candidates, {"total_candidates": count("*")}),
        (milestones, counts | rates),
        *other_sources,
    ]
    return build_long_report(sources, metrics, "metric", "value").withColumn(
        "value", col("value").cast("double")
    )


def kpi_history(
    candidates: DataFrame,
    events: DataFrame,
    scorecards: DataFrame,
    start_date: date,
    end_date: date,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return the KPIs as of the start of each month, from the month of `start_date` through that of `end_date`.

    The counts are cumulative: once counted, a candidate is included in every later month. The tables are therefore
    read once to find each candidate's first month per metric, and only the monthly totals are accumulated.
    """
    first_month, last_month = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    if first_month > last_month:
        raise ValueError(
            f"the history cannot start at {start_date} and end at {end_date}"
        )

    def next_month_index(time_column: str) -> Column:
        return year(parse_time(time_column)) * 12 + month(parse_time(time_column))

    labels = _kpi_stage_labels(stages)
    stage_events = stage_filter(events, list(labels.values())).withColumn(
        "month", next_month_index("entered_stage_at")
    )
    month_columns = (
        when(col("stage_name") == label, col("month")).alias(name)
        for name, label in labels.items()
    )
    combined = union_all(
        stage_events.select("candidate_id", *month_columns),
        scorecards.select(
            "candidate_id", next_month_index("submitted_at").alias("scored")
        ),
    )
    milestone_months = combined.groupBy("candidate_id").agg(
        *(F.min(name).alias(name) for name in (*labels, "scored"))
    )
    has_scored_panel = isnotnull("panel_candidates") & isnotnull("scored")
    milestone_months = milestone_months.withColumn(
        "scored_panels", when(has_scored_panel, greatest("panel_candidates", "scored"))
    )
    metric_months = union_all(
        milestone_months.unpivot([], [*labels, "scored_panels"], "metric", "month"),
        candidates.select(
            lit("total_candidates").alias("metric"),
            next_month_index("applied_at").alias("month"),
        ),
        # This placeholder row ensures every month appears without contributing to any metric.
        candidates.sparkSession.range(1, numPartitions=1).select(
            lit(first_month).alias("month")
        ),
    )
    monthly_counts = metric_months.groupBy("metric", "month").count()
    months = sequence(greatest("month", lit(first_month)), lit(last_month))
    exploded_counts = monthly_counts.withColumn(
        "month", explode(when(col("month") <= last_month, months))
    )
    as_of = add_months(lit(start_date.replace(day=1)), col("month") - first_month)
    totals = exploded_counts.groupBy(as_of.alias("as_of")).agg(
        *(
            F.sum(when(col("metric") == name, col("count")).otherwise(0)).alias(name)
            for name in ("total_candidates", *labels, "scored_panels")
        )
    )
    rates = {
        "offer_acceptance_rate": rate("hired", "offers"),
        "scorecard_completion_rate": rate("scored_panels", "panel_candidates"),
    }
    return totals.withColumns(rates).drop("scored_panels").orderBy("as_of")
