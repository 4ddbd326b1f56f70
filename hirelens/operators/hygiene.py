"""Data quality checks on the stored tables: dashboard counts and the underlying failing rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from hirelens.frames import build_long_report, union_all, explode_by_conditions
from hirelens.functions.text import is_blank
from hirelens.functions.times import is_at_or_before
from hirelens.operators.cleaning import IDENTITY_COLUMNS
from hirelens.operators.events import stage_filter
from hirelens.operators.kpis import label_conditions, candidate_milestones
from hirelens.stages import STAGES, StageModel

# Checks included in the hygiene report, in output order.
CHECK_NAMES = (
    "missing_owner",
    "missing_target_role",
    "missing_current_stage",
    "duplicate_candidates",
    "invalid_stage_labels",
    "stage_date_issues_exited_le_entered",
    "hired_without_offer",
    "panel_without_scorecard",
)


def has_invalid_label(stages: StageModel = STAGES) -> Column:
    """Match events whose raw stage label is null or not a valid stage."""
    return isnull("stage_name") | ~col("stage_name").isin(*stages.valid)


def has_date_issue(stages: StageModel = STAGES) -> Column:
    """Match non-terminal stays that end at or before their start. Never true if a timestamp is unparseable."""
    not_terminal = isnull("stage_name") | ~col("stage_name").isin(*stages.terminal)
    return not_terminal & is_at_or_before("exited_stage_at", "entered_stage_at")


def _candidate_checks() -> dict[str, Column]:
    return {
        f"missing_{name}": is_blank(name)
        for name in ("owner", "target_role", "current_stage")
    }


def event_checks(stages: StageModel) -> dict[str, Column]:
    return {
        "invalid_stage_labels": has_invalid_label(stages),
        "stage_date_issues_exited_le_entered": has_date_issue(stages),
    }


def duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Return raw (unnormalized) identities that have multiple applications, with the count in `c`."""
    return (
        candidates.groupBy(*IDENTITY_COLUMNS)
        .agg(count("*").alias("c"))
        .filter(col("c") > 1)
    )


def data_hygiene_report(
    candidates: DataFrame,
    events: DataFrame,
    scorecards: DataFrame,
    checks: Sequence[str] = CHECK_NAMES,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return one row (`check_name`, `n`) for each of `checks`, including those with no failures."""
    if "panel_without_scorecard" not in checks:
        scorecards = scorecards.limit(0)
    late_stage_events = stage_filter(events, [stages.hired, stages.offer, stages.panel])
    event_source = (
        events,
        {name: count_if(condition) for name, condition in event_checks(stages).items()},
    )
    return hygiene_report_from_milestones(
        candidates,
        candidate_milestones(late_stage_events, scorecards, **label_conditions(stages)),
        event_source,
        checks,
    )


def hygiene_report_from_milestones(
    candidates: DataFrame,
    milestones: DataFrame,
    event_source: tuple[DataFrame, Mapping[str, Column]],
    checks: Sequence[str] = CHECK_NAMES,
) -> DataFrame:
    """Build the hygiene report from the output of `candidate_milestones`.

    `event_source` pairs a DataFrame with the aggregations that count failures of the `event_checks`.
    """
    process_checks = {
        "hired_without_offer": col("hired") & ~col("offers"),
        "panel_without_scorecard": col("panel_candidates") & isnull("scored"),
    }
    check_inputs = [
        (candidates, _candidate_checks()),
        (duplicate_groups(candidates), {"duplicate_candidates": lit(True)}),
        (milestones, process_checks),
    ]
    sources = [
        (df, {name: count_if(condition) for name, condition in conditions.items()})
        for df, conditions in check_inputs
    ]
    return build_long_report([*sources, event_source], checks, "check_name", "n")


def hygiene_worklist(
    candidates: DataFrame, events: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Return one row per source row and failed row-level check, with the owner who can fix it."""

    def find_failures(df: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
        failed = explode_by_conditions(df, "check_name", checks)
        return failed.select(
            "check_name", col(key).alias("row_id"), "candidate_id", "owner"
        )

    return union_all(
        find_failures(candidates, "candidate_id", _candidate_checks()),
        find_failures(events, "event_id", event_checks(stages)),
    )


def _panel_counts(
    events: DataFrame, scorecards: DataFrame, stages: StageModel
) -> DataFrame:
    combined = union_all(
        stage_filter(events, [stages.panel]).select(
            "candidate_id", lit(True).alias("is_panel")
        ),
        scorecards.select("candidate_id", lit(False).alias("is_panel")),
    )
    counts = combined.groupBy("candidate_id").agg(
        count_if("is_panel").alias("n_panel_events"),
        count_if(~col("is_panel")).alias("n_scorecards"),
    )
    return counts.filter(col("n_panel_events") > 0).withColumn(
        "scored", col("n_scorecards") > 0
    )


def panel_scored(
    events: DataFrame, scorecards: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Return panel candidates with at least one scorecard from any stage."""
    return (
        _panel_counts(events, scorecards, stages)
        .filter("scored")
        .select("candidate_id")
    )


def panel_unscored(
    events: DataFrame, scorecards: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Return panel candidates with no scorecards."""
    return (
        _panel_counts(events, scorecards, stages)
        .filter(~col("scored"))
        .select("candidate_id")
    )


def panel_scorecard_status(
    events: DataFrame,
    scorecards: DataFrame,
    candidates: DataFrame,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return the scorecard status and owner of every panel candidate."""
    owners = candidates.select("candidate_id", "owner")
    status = _panel_counts(events, scorecards, stages).join(
        owners, "candidate_id", "left"
    )
    return status.select(
        "candidate_id", "owner", "n_panel_events", "n_scorecards", "scored"
    )
