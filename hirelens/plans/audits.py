"""Data quality audits of the stored tables, and worklists of rows to fix."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.frames import create_small_df
from hirelens.operators import (
    cleaning,
    constraints,
    counts,
    duplicates,
    funnel,
    hygiene,
    journeys,
    profiles,
)
from hirelens.schemas import TEXT, Table, schema_of
from hirelens.sources.csv_files import REPLACED
from hirelens.sources.files import FileSystemClient
from hirelens.sources.store import Store


def table_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return counts.table_counts(Store(spark, store_dir).read_all())


def obsolete_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List old table and dataset versions that a retention job may delete once they have no readers."""
    store = Store(spark, store_dir)
    tables = (store.table(Table(name, schema_of())) for name in store.table_names())
    folders = [folder for table in tables for folder in table.obsolete_folders()]
    folders += FileSystemClient(spark).paths(f"{store.path}/{REPLACED}/*")
    return create_small_df(
        spark, [{"folder": folder} for folder in folders], schema_of(folder=TEXT)
    )


def column_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Profile every stored column: nulls, blanks, padding, distinct values, most frequent value and range.

    This reveals placeholders and implausible values that the predefined hygiene checks do not cover.
    """
    return profiles.column_profile(Store(spark, store_dir).read_all())


def store_integrity(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report primary key, not-null and foreign key violations in the stored tables.

    Parquet enforces no constraints, so run this on tables written by anything other than a load job.
    """
    return constraints.constraint_violations(Store(spark, store_dir).read_all())


def primary_key_violations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report missing and duplicate primary keys in the stored tables."""
    return constraints.primary_key_violations(Store(spark, store_dir).read_all())


def not_null_violations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report nulls in the required columns of the stored tables."""
    return constraints.not_null_violations(Store(spark, store_dir).read_all())


def foreign_key_violations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report stored events and scorecards that reference a missing candidate."""
    return constraints.foreign_key_violations(Store(spark, store_dir).read_all())


def events_by_stage(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count events by stage label.

    Labels are not normalized, so renamed or mistyped stages are easy to spot after a load.
    """
    return counts.events_by_stage(Store(spark, store_dir).events)


def candidates_by_role(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count applications by target role.

    Roles are not normalized, so missing or mistyped values are easy to spot after a load.
    """
    return counts.candidates_by_role(Store(spark, store_dir).candidates)


def hires_by_role(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count hire events by target role."""
    store = Store(spark, store_dir)
    return counts.hires_by_role(store.events, store.candidates)


def hygiene_worklist(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the rows that fail the row-level hygiene checks.

    The hygiene report only gives counts. This identifies the affected rows and whom to contact.
    """
    store = Store(spark, store_dir)
    return hygiene.hygiene_worklist(store.candidates, store.events)


def duplicate_groups(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the candidate identities with more than one application."""
    return hygiene.duplicate_groups(Store(spark, store_dir).candidates)


def panel_scorecard_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report whether each panel candidate has a scorecard, along with the owner to contact."""
    store = Store(spark, store_dir)
    return hygiene.panel_scorecard_status(
        store.events, store.scorecards, store.candidates
    )


def missing_prerequisites(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find candidates who reached a funnel step without its predecessor, such as a hire without an offer.

    Each case indicates a skipped step or a missing event, and either can push a conversion rate above 1.
    """
    return funnel.missing_prerequisites(Store(spark, store_dir).events)


def history_anomalies(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find duplicate entries, overlaps, gaps, backward transitions and activity after a terminal outcome.

    These are only visible when a candidate's events are read in order, and they distort all time-in-stage metrics.
    """
    return journeys.history_anomalies(Store(spark, store_dir).events)


def cleaning_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count the applications and events that cleaning would remove."""
    store = Store(spark, store_dir)
    return cleaning.cleaning_report(store.candidates, store.events)


def cleaning_impact(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare the funnel before and after cleaning labels and deduplicating applications.

    The reports read uncleaned tables. This measures how much that affects their results.
    """
    store = Store(spark, store_dir)
    return cleaning.cleaning_impact(store.candidates, store.events)


def near_duplicate_candidates(
    spark: SparkSession, store_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find near-duplicate applications that differ by case, padding or a typo in the name.

    Cleaning only removes exact duplicates. This pairs each remaining duplicate with its closest earlier application.
    """
    return duplicates.near_duplicate_candidates(
        Store(spark, store_dir).candidates, max_edits
    )


def person_clusters(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cluster applications by person (entity resolution), allowing for typos and changes of role or employer.

    Use this to count people instead of applications, or to find a person's earlier applications.
    """
    return duplicates.person_clusters(Store(spark, store_dir).candidates)
