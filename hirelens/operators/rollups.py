"""A per-candidate rollup shared by the KPI, hygiene and role reports, so a refresh shuffles the events only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lit, zeroifnull

from hirelens.frames import union_all
from hirelens.functions.labels import step_mask
from hirelens.operators import aging, funnel, hygiene, kpis
from hirelens.stages import STAGES, StageModel


def candidate_rollup(
    events: DataFrame, scorecards: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Return the `reach` bitmask, `kpis.candidate_milestones` flags and error counts for each candidate with events."""
    conditions = kpis.label_conditions(stages)
    checks = hygiene.event_checks(stages) | {
        "n_marked": col("stage_name") == stages.invalid_mark
    }
    event_flags = events.withColumns(checks).select(
        "candidate_id", "stage_name", *checks
    )
    combined = union_all(
        event_flags, scorecards.select("candidate_id", lit(True).alias("scored"))
    )
    per_candidate = combined.groupBy("candidate_id").agg(
        step_mask("stage_name", stages.steps).alias("reach"),
        bool_or("scored").alias("scored"),
        bool_or(isnull("scored")).alias("has_events"),
        *(bool_or(condition).alias(name) for name, condition in conditions.items()),
        *(count_if(name).alias(name) for name in checks),
    )
    return per_candidate.filter("has_events").drop("has_events")


def kpi_summary(
    roles: DataFrame, candidates: DataFrame, rollup: DataFrame, stay_totals: DataFrame
) -> DataFrame:
    invalid_source = (rollup, {"invalid_stage_events": zeroifnull(F.sum("n_marked"))})
    stale_source = (
        aging.extract_stale_stays(stay_totals).select("candidate_id").distinct(),
        {kpis.STALE: count("*")},
    )
    return kpis.kpis_from_milestones(
        roles, candidates, rollup, [invalid_source, stale_source]
    )


def data_hygiene_report(
    candidates: DataFrame, rollup: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    error_counts = {
        name: zeroifnull(F.sum(name)) for name in hygiene.event_checks(stages)
    }
    return hygiene.hygiene_report_from_milestones(
        candidates, rollup, (rollup, error_counts)
    )


def role_funnel_metrics(
    candidates: DataFrame, rollup: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    return funnel.funnel_metrics_from_masks(
        rollup.select("candidate_id", "reach"), candidates, stages=stages
    )
