"""Enforce the data retention policy for applicants."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from hirelens import defaults
from hirelens.frames import create_small_df, union_all
from hirelens.operators.expiry import expiry_decisions
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.schemas import (
    CANDIDATES,
    INTEGER,
    SCORECARDS,
    STAGE_EVENTS,
    TEXT,
    Table,
    schema_of,
)
from hirelens.sources.journal import Journal
from hirelens.sources.scratch import materialize, materialize_with_metrics
from hirelens.sources.store import Store

log = logging.getLogger(__name__)

PURGE_LOG = Table(
    "purge_log",
    schema_of(
        candidate_id=INTEGER, n_events_removed=INTEGER, n_scorecards_removed=INTEGER
    ),
    key="candidate_id",
)

_PENDING_PURGE = Table("purge_in_progress", PURGE_LOG.schema)
# Purge the candidates table last so that events and scorecards are never orphaned.
_PURGED_TABLES = (STAGE_EVENTS, SCORECARDS, CANDIDATES)


def purge_expired_candidates(
    spark: SparkSession,
    store_dir: str,
    target_dir: str | None = None,
    cut_off: date = defaults.RETENTION_CUTOFF,
) -> DataFrame:
    """Delete never-hired applicants who have been inactive since the cutoff, along with their events and scorecards.

    `purge_log` records only their IDs and deleted row counts. The purge list is persisted before any table is
    modified, so rerunning after an interruption resumes the same purge. A new target contains no deleted rows.
    When purging in place, earlier table versions retain them until you delete the `superseded_copies` paths.
    Returns the purge decision and the deleted and remaining row counts for each candidate.
    """
    store = Store(spark, store_dir)
    target = Store.or_scratch(spark, target_dir)
    decisions = materialize(
        expiry_decisions(store.candidates, store.events, store.scorecards, cut_off)
    )
    expired = decisions.filter("purged").select(PURGE_LOG.columns)
    journal = Journal(spark, f"{target.path}/_journal/purge")
    pending_purge = target.table(_PENDING_PURGE)
    start_entry = {"finished": False, "load": store.table(CANDIDATES).origin()}
    if journal.last() == start_entry:
        expired = union_all(
            pending_purge.read(),
            expired.join(pending_purge.read(), "candidate_id", "left_anti"),
        )
    pending_purge.replace(expired)
    journal.record(**start_entry)

    ids = pending_purge.read().select("candidate_id")
    retained = {
        table: salted_lookup_join(
            store.read(table), ids, ids.columns, table.key, "left_anti"
        )
        for table in _PURGED_TABLES
    }
    target.replace_together(retained)
    referenced_ids = union_all(
        *(target.read(table).select("candidate_id") for table in _PURGED_TABLES)
    )
    remaining_counts = referenced_ids.groupBy("candidate_id").agg(
        count("*").alias("n_rows_left")
    )
    result = decisions.select("candidate_id", "last_activity_at").join(
        pending_purge.read(), "candidate_id", "left"
    )
    result = result.withColumn("purged", isnotnull("n_events_removed")).select(
        decisions.columns
    )
    result, metrics = materialize_with_metrics(
        result.join(remaining_counts, "candidate_id", "left").fillna(
            0, [*PURGE_LOG.columns[1:], "n_rows_left"]
        ),
        n_survivors=count_if(col("purged") & (col("n_rows_left") > 0)),
    )
    if metrics["n_survivors"]:
        raise RuntimeError(
            f"the tables at {target.path} still refer to {metrics['n_survivors']} purged candidates"
        )
    target.table(PURGE_LOG).merge(pending_purge.read())
    journal.record(finished=True)
    if any(target.table(table).superseded_paths() for table in _PURGED_TABLES):
        log.warning(
            "earlier versions at %s still hold the purged rows; superseded-copies lists them",
            target.path,
        )
    return result


def superseded_copies(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the old candidate, event and scorecard table versions that must be deleted to make a purge permanent."""
    store = Store(spark, store_dir)
    paths = [
        {"path": path}
        for table in _PURGED_TABLES
        for path in store.table(table).superseded_paths()
    ]
    return create_small_df(spark, paths, schema_of(path=TEXT))
