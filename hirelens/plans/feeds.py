"""Jobs that apply change feeds incrementally, so cost scales with change volume rather than table size."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, unix_seconds, xxhash64

from hirelens.frames import create_empty_df, union_all
from hirelens.functions.times import seconds_to_epoch_day
from hirelens.operators import changes, weekly_changes
from hirelens.operators.constraints import is_missing_required
from hirelens.schemas import CANDIDATE_FEED, CANDIDATES, EVENT_FEED, STAGE_EVENTS, Table
from hirelens.session import run_in_parallel
from hirelens.sources.journal import Journal
from hirelens.sources.scratch import materialize, materialize_with_metrics, release
from hirelens.sources.store import Store
from hirelens.sources.versioned import DELETED, VersionedTable

N_BATCHES = 3

_COPY_PREFIX = "copy-of-"


def upsert_candidates(
    spark: SparkSession,
    store_dir: str,
    target_dir: str | None = None,
    n_batches: int = N_BATCHES,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge the candidate feed into the candidates table in batches and return the updated table.

    The target may be the source store. Any other target is initialised with a copy of the source table and
    reinitialised whenever the store has been reloaded.
    """
    store = Store(spark, store_dir)
    target = _prepare_target(CANDIDATES, store, target_dir)
    merge_feed(
        store.read(CANDIDATE_FEED), CANDIDATES, target, None, n_batches, stop_after
    )
    return target.candidates


def upsert_stage_events(
    spark: SparkSession,
    store_dir: str,
    target_dir: str | None = None,
    n_batches: int = N_BATCHES,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge the event feed into the events table in batches and return the updated table.

    A message is rejected if its candidate id appears in neither the candidates table nor the candidate feed.
    """
    store = Store(spark, store_dir)
    target = _prepare_target(STAGE_EVENTS, store, target_dir)
    known_ids_df = union_all(
        store.candidates.select("candidate_id"),
        store.read(CANDIDATE_FEED).select("candidate_id"),
    )
    merge_feed(
        store.read(EVENT_FEED),
        STAGE_EVENTS,
        target,
        known_ids_df,
        n_batches,
        stop_after,
    )
    return target.events


def _prepare_target(table: Table, store: Store, target_dir: str | None) -> Store:
    target = Store.or_scratch(store.spark, target_dir)
    origin = target.table(table).origin()
    source_origin = store.table(table).origin()
    if origin is None or (
        origin.startswith(_COPY_PREFIX)
        and origin not in (source_origin, f"{_COPY_PREFIX}{source_origin}")
    ):
        target.table(table).replace(
            store.read(table), origin=f"{_COPY_PREFIX}{source_origin}"
        )
    return target


def _reset_if_origin_changed(
    origin: str, state_table: VersionedTable
) -> VersionedTable:
    """Truncate a state table if it belongs to a different load."""
    if state_table.origin() != origin:
        state_table.replace(
            create_empty_df(state_table.spark, state_table.schema), origin=origin
        )
    return state_table


def merge_feed(
    feed_df: DataFrame,
    table: Table,
    target: Store,
    parent_ids_df: DataFrame | None = None,
    n_batches: int = N_BATCHES,
    stop_after: int | None = None,
) -> None:
    """Apply pending feed messages to the target table, in up to `n_batches` batches by day received.

    A day is pending until the journal records its current message fingerprint, so the next run resumes one that was
    interrupted or limited to `stop_after` batches. Rejected messages are written to `<table>_rejected`.
    `<table>_applied` tracks the last message applied to each key, including deletes, so a late or replayed message
    cannot overwrite a newer one. The journal and both tables are scoped to one load of the table and are reset
    after a reload.
    """
    origin = target.table(table).origin()
    journal = Journal(target.spark, f"{target.path}/_journal/{table.name}/{origin}")
    day = seconds_to_epoch_day(unix_seconds("received_at"))
    pending_fingerprints = _pending_days(feed_df, day, journal)
    if not pending_fingerprints:
        return

    classified_df = materialize(
        changes.with_rejection_reason(
            feed_df.filter(day.isin(*pending_fingerprints)), table, parent_ids_df
        )
    )
    quarantine_table = _reset_if_origin_changed(
        origin,
        target.table(
            Table(f"{table.name}_rejected", classified_df.schema, key="message_id")
        ),
    )
    quarantine_table.merge(classified_df.filter(isnotnull("reason")).distinct())

    applied_schema = classified_df.select(table.key, *changes.MESSAGE_ORDER).schema
    applied_table = _reset_if_origin_changed(
        origin,
        target.table(Table(f"{table.name}_applied", applied_schema, key=table.key)),
    )
    days = sorted(pending_fingerprints)
    batch_size = math.ceil(len(pending_fingerprints) / n_batches)
    for start in range(0, len(days), batch_size)[:stop_after]:
        batch_days = days[start : start + batch_size]
        accepted_df = classified_df.filter(
            isnull("reason") & day.between(batch_days[0], batch_days[-1])
        )
        latest_df = changes.get_latest_messages(accepted_df, [table.key])
        updates_df = materialize(
            changes.filter_newer_messages(latest_df, applied_table.read(), table.key)
        )
        target.table(table).merge(updates_df.withColumnRenamed("is_deleted", DELETED))
        applied_table.merge(updates_df)
        release(updates_df)
        journal.record(
            days={
                epoch_day: pending_fingerprints[epoch_day] for epoch_day in batch_days
            }
        )
    release(classified_df)


def _pending_days(feed_df: DataFrame, day: Column, journal: Journal) -> dict[int, str]:
    """Return the message fingerprints missing from the journal, by day. Collects only one row per day."""
    processed = {
        (int(epoch_day), digest)
        for entry in journal.entries()
        for epoch_day, digest in entry["days"].items()
    }
    fingerprint = F.sum(xxhash64("message_id").cast("decimal(38, 0)")).cast("string")
    return dict(
        row
        for row in feed_df.groupBy(day).agg(fingerprint).collect()
        if tuple(row) not in processed
    )


def candidate_history(
    spark: SparkSession, store_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the `candidate_history` table with every version of each candidate's role, stage and owner.

    The merged table holds only current state. This one supports point-in-time queries, such as an application's past owner.
    """
    store = Store(spark, store_dir)
    history_df = changes.build_candidate_history(
        store.candidates, store.read(CANDIDATE_FEED)
    )
    return Store.or_scratch(spark, target_dir).save("candidate_history", history_df)


def snapshot_changes(
    spark: SparkSession, old_dir: str, new_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare two stores' candidates and events, and list every added, removed and changed row.

    Run it before a new full export replaces the stored tables. The full `old` and `new` rows are written to the
    `candidates_changes` and `stage_events_changes` tables in `out_dir`. Neither store is modified.
    """
    old_store = Store(spark, old_dir)
    new_store = Store(spark, new_dir)
    out_store = Store.or_scratch(spark, out_dir)

    def diff_table(table: Table) -> DataFrame:
        diff_df = out_store.save(
            f"{table.name}_changes",
            changes.diff_snapshots(old_store.read(table), new_store.read(table), table),
        )
        return diff_df.select(
            lit(table.name).alias("table_name"), "row_id", "change", "changed_columns"
        )

    return union_all(*run_in_parallel(spark, diff_table, (CANDIDATES, STAGE_EVENTS)))


def weekly_metrics_incremental(
    spark: SparkSession, store_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update `weekly_metrics` from the event feed, reading and rewriting only the affected weeks.

    The first run after a load builds the report from the loaded events, plus a ledger of stage entries partitioned
    by week. Applied messages are tracked in a separate table, so the stored events are not modified and the
    feed may add, replay or drop old messages between runs.
    """
    store = Store(spark, store_dir)
    target = Store.or_scratch(spark, target_dir)
    report_table = target.table(
        Table("weekly_metrics", weekly_changes.report_schema(), key="year_week")
    )
    ledger_table = VersionedTable(
        spark,
        f"{target.path}/weekly_ledger",
        weekly_changes.LEDGER_SCHEMA,
        partition_by="week",
    )
    applied_table = target.table(
        Table("weekly_metrics_applied", EVENT_FEED.schema, key="event_id")
    )
    origin = store.table(STAGE_EVENTS).origin()
    if applied_table.origin() != origin or origin is None:
        version_no = max(
            table.next_number() for table in (report_table, ledger_table, applied_table)
        )
        ledger_table.replace(
            weekly_changes.compute_ledger_deltas(store.events.limit(0), store.events),
            version_no,
        )
        report_table.replace(
            weekly_changes.report_from_ledger(ledger_table.read()), version_no
        )
        applied_table.replace(
            create_empty_df(spark, applied_table.schema), version_no, origin
        )

    # All three writes share a version number and `applied_table` commits last, so an interrupted update is redone in full.
    version_no = applied_table.next_number()
    latest_df = changes.get_latest_messages(
        store.read(EVENT_FEED).filter(~is_missing_required(STAGE_EVENTS)), ["event_id"]
    )
    updates_df, metrics = materialize_with_metrics(
        changes.filter_newer_messages(latest_df, applied_table.read(), "event_id"),
        lowest=F.min("event_id"),
    )
    if metrics["lowest"] is not None:
        previous_events_df = changes.apply_messages(
            store.events, applied_table.read(), "event_id"
        )
        # Ids increase over time and corrections target recent events, so this filter lets the scan skip most files.
        replaced_df = previous_events_df.filter(
            col("event_id") >= metrics["lowest"]
        ).join(updates_df, "event_id", "left_semi")
        deltas_df = materialize(
            weekly_changes.compute_ledger_deltas(
                replaced_df, updates_df.filter(~col("is_deleted"))
            )
        )
        # Safe to collect: at most 54 weeks per year, plus null.
        weeks = [row["week"] for row in deltas_df.select("week").distinct().collect()]
        report_table.merge(
            weekly_changes.compute_report_changes(
                union_all(ledger_table.read(before=version_no), deltas_df), weeks
            ),
            version_no,
        )
        ledger_table.merge(deltas_df, version_no)
        applied_table.merge(updates_df, version_no)
    return report_table.read(before=applied_table.next_number()).orderBy("year_week")
