"""Jobs that compute a single KPI or hygiene count for a dashboard card or monitor.

Each job returns one row of the full report and reads only the tables and columns needed for that row.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.hygiene import data_hygiene_report
from hirelens.operators.kpis import kpi_summary
from hirelens.sources.store import Store


def _compute_kpi(store: Store, metric: str) -> DataFrame:
    return kpi_summary(
        store.roles, store.candidates, store.events, store.scorecards, [metric]
    )


def _run_check(store: Store, check: str) -> DataFrame:
    return data_hygiene_report(
        store.candidates, store.events, store.scorecards, [check]
    )


def kpi_open_roles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count roles with status Open, regardless of headcount."""
    return _compute_kpi(Store(spark, store_dir), "open_roles")


def kpi_total_candidates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count all applications, including duplicates."""
    return _compute_kpi(Store(spark, store_dir), "total_candidates")


def kpi_offers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count distinct candidates who received an offer."""
    return _compute_kpi(Store(spark, store_dir), "offers")


def kpi_hired(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count distinct candidates who were hired."""
    return _compute_kpi(Store(spark, store_dir), "hired")


def kpi_rejected(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count distinct candidates with an event labelled Rejected. The `outcome` column is not trusted."""
    return _compute_kpi(Store(spark, store_dir), "rejected")


def kpi_withdrawn(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count distinct candidates who withdrew."""
    return _compute_kpi(Store(spark, store_dir), "withdrawn")


def kpi_offer_acceptance_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the ratio of hired candidates to candidates with an offer, or null if there are no offers."""
    return _compute_kpi(Store(spark, store_dir), "offer_acceptance_rate")


def kpi_stale_candidates_gt_7d(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count distinct candidates with a closed stay longer than seven days."""
    return _compute_kpi(Store(spark, store_dir), "stale_candidates_gt_7d")


def kpi_invalid_stage_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count events that the applicant tracking system itself flagged as having an invalid label."""
    return _compute_kpi(Store(spark, store_dir), "invalid_stage_events")


def kpi_panel_candidates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count distinct candidates who reached a panel interview."""
    return _compute_kpi(Store(spark, store_dir), "panel_candidates")


def kpi_scorecard_completion_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the share of panel candidates with at least one scorecard row, or null if there are no panels."""
    return _compute_kpi(Store(spark, store_dir), "scorecard_completion_rate")


def check_missing_owner(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count applications without a recruiter."""
    return _run_check(Store(spark, store_dir), "missing_owner")


def check_missing_target_role(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count applications without a target role."""
    return _run_check(Store(spark, store_dir), "missing_target_role")


def check_missing_current_stage(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count applications without a current stage."""
    return _run_check(Store(spark, store_dir), "missing_current_stage")


def check_duplicate_candidates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count candidate identities with more than one application (duplicate groups, not extra rows)."""
    return _run_check(Store(spark, store_dir), "duplicate_candidates")


def check_invalid_stage_labels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count events whose raw stage label is invalid."""
    return _run_check(Store(spark, store_dir), "invalid_stage_labels")


def check_stage_date_issues_exited_le_entered(
    spark: SparkSession, store_dir: str
) -> DataFrame:
    """Count non-terminal stays whose exit time is at or before their entry time."""
    return _run_check(Store(spark, store_dir), "stage_date_issues_exited_le_entered")


def check_hired_without_offer(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count hired candidates with no offer at any point in their history."""
    return _run_check(Store(spark, store_dir), "hired_without_offer")


def check_panel_without_scorecard(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count panel candidates with no scorecard row."""
    return _run_check(Store(spark, store_dir), "panel_without_scorecard")
