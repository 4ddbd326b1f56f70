"""Tests for applying change feeds: interrupted runs, replays, late messages and feeds that grow between runs."""

import pytest

from hirelens.plain_sql import load_sql
from hirelens.plans import feeds, loading
from hirelens.schemas import CANDIDATE_FEED, EVENT_FEED
from hirelens.sources import versioned
from hirelens.sources.versioned import VersionedTable
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql
from tests.faults import InjectedCrash, crash_once
from tests.rows import (
    make_change_message,
    make_stage_event,
    collect_tuples,
    write_csv_delivery,
    write_parquet,
    write_store,
)


def test_upsert_resumes_after_stop_and_is_noop_once_complete(
    spark, awkward_dir, tmp_path
):
    partial_rows = feeds.upsert_candidates(
        spark, awkward_dir, str(tmp_path), n_batches=4, stop_after=1
    ).collect()
    resumed_df = feeds.upsert_candidates(spark, awkward_dir, str(tmp_path), n_batches=2)
    assert sorted(partial_rows) != sorted(resumed_df.collect())
    assert_matches_sql(resumed_df, load_sql("upserted_candidates"), awkward_dir)
    files_before = set(tmp_path.rglob("*"))
    feeds.upsert_candidates(spark, awkward_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("n_writes", [3, 5, 6])
def test_interrupted_batch_is_replayed_idempotently(
    spark, awkward_dir, tmp_path, monkeypatch, n_writes
):
    crash_once(monkeypatch, VersionedTable, "publish", after_calls=n_writes)
    with pytest.raises(InjectedCrash):
        feeds.upsert_stage_events(spark, awkward_dir, str(tmp_path))
    resumed_df = feeds.upsert_stage_events(
        spark, awkward_dir, str(tmp_path), n_batches=5
    )
    assert_matches_sql(resumed_df, load_sql("upserted_events"), awkward_dir)


def test_late_messages_for_processed_days_are_applied(spark, tmp_path):
    tables = generate_edge_case_tables()
    store_dir = write_store(
        tmp_path, **tables | {"candidate_feed": tables["candidate_feed"][::2]}
    )
    feeds.upsert_candidates(spark, store_dir, store_dir, n_batches=1)
    write_parquet(
        tmp_path / "candidate_feed.parquet", CANDIDATE_FEED, tables["candidate_feed"]
    )
    assert_matches_sql(
        feeds.upsert_candidates(spark, store_dir, store_dir, 1),
        load_sql("upserted_candidates"),
        store_dir,
    )


def test_upsert_ignores_stale_messages_and_records_rejection_reasons(spark, tmp_path):
    feed = [
        make_change_message(
            1, 5, 5, event_id=1, **make_stage_event(1, "Panel", exited="2026-04-05")
        ),
        make_change_message(
            2, 5, 5, is_deleted=True, event_id=2, **make_stage_event(1, "Offer")
        ),
        make_change_message(3, 2, 9, event_id=1, **make_stage_event(1, "Panel")),
        make_change_message(4, 2, 9, event_id=2, **make_stage_event(1, "Offer")),
        make_change_message(
            5, 9, 9, is_deleted=True, event_id=1, **make_stage_event(77, "Panel")
        ),
        *[make_change_message(6, 9, 9, event_id=1, **make_stage_event(1, None))] * 2,
    ]
    initial_tables = {
        "candidates": [{"full_name": "Ana"}],
        "stage_events": [make_stage_event(1, "Panel"), make_stage_event(1, "Offer")],
    }
    store_dir = write_store(tmp_path, event_feed=feed, **initial_tables)
    merged_df = feeds.upsert_stage_events(spark, store_dir, store_dir)
    assert collect_tuples(merged_df, "event_id", "exited_stage_at") == [
        (1, "2026-04-05")
    ]
    rejected_df = spark.read.parquet(f"{store_dir}/stage_events_rejected/*")
    assert sorted(collect_tuples(rejected_df, "message_id", "reason")) == [
        (5, "unknown_parent"),
        (6, "missing_required"),
    ]


def test_weekly_metrics_rewrites_only_changed_weeks(spark, tmp_path):
    events = [
        make_stage_event(1, "Panel", "2025-01-06"),
        make_stage_event(2, "Panel", "2025-01-13"),
        make_stage_event(3, "Panel", "tbd"),
    ]
    feed = [
        make_change_message(
            1,
            1,
            1,
            event_id=1,
            **make_stage_event(1, "Panel", "2025-01-06", "2025-01-08"),
        ),
        make_change_message(
            2, 1, 1, event_id=2, **make_stage_event(2, "Panel", "2025-01-20")
        ),
        make_change_message(
            3, 1, 1, is_deleted=True, event_id=3, **make_stage_event(3, "Panel")
        ),
    ]
    store_dir = write_store(tmp_path, stage_events=events, event_feed=feed)
    for _ in range(2):
        report_df = feeds.weekly_metrics_incremental(spark, store_dir, store_dir)
        assert collect_tuples(report_df, "year_week", "interview") == [
            ("2025-01", 1),
            ("2025-03", 1),
        ]
        rewritten_df = spark.read.parquet(
            f"{store_dir}/weekly_metrics/*-changes-*"
        ).orderBy("year_week")
        assert collect_tuples(rewritten_df, "year_week") == [
            (None,),
            ("2025-02",),
            ("2025-03",),
        ]


def test_recomputed_weeks_include_existing_events(spark, tmp_path):
    events = [
        make_stage_event(candidate_id, "Panel", day)
        for candidate_id, day in enumerate(("2025-12-31", "2026-01-01", "2026-01-04"))
    ]
    feed = [
        make_change_message(
            1, 1, 1, event_id=9, **make_stage_event(9, "Panel", "2026-01-03")
        )
    ]
    report_df = feeds.weekly_metrics_incremental(
        spark, write_store(tmp_path, stage_events=events, event_feed=feed)
    )
    assert collect_tuples(report_df, "year_week", "interview") == [
        ("2025-52", 1),
        ("2026-00", 3),
    ]


def test_weekly_metrics_handles_feed_split_across_runs(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    store_dir = write_store(tmp_path, **tables)
    for batch in (tables["event_feed"][::2], tables["event_feed"][1::2]):
        write_parquet(tmp_path / "event_feed.parquet", EVENT_FEED, batch)
        report_df = feeds.weekly_metrics_incremental(spark, store_dir, store_dir)
    assert_matches_sql(report_df, load_sql("weekly_metrics_after_feed"), awkward_dir)


def test_feeds_are_reapplied_after_reload_but_not_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACTION_INTERVAL", 1)
    monkeypatch.setattr(versioned, "COMPACTION_SHARE", 0)
    store_dir = str(tmp_path / "store")
    copy_dir = str(tmp_path / "copy")
    write_store(
        tmp_path / "store",
        candidate_feed=[make_change_message(1, 1, 1, candidate_id=1, full_name="New")],
        event_feed=[
            make_change_message(
                1, 1, 1, event_id=1, **make_stage_event(1, "Offer", "2025-01-13")
            )
        ],
    )
    for other_name, other_day, other_week in (
        ("Bo", "2025-02-03", "2025-05"),
        ("Cy", "2025-03-03", "2025-09"),
    ):
        candidates = [{"full_name": "Old"}, {"full_name": other_name}]
        events = [
            make_stage_event(1, "Panel", "2025-01-06"),
            make_stage_event(2, "Hired", other_day),
        ]
        loading.load_tables(
            spark,
            write_csv_delivery(
                tmp_path / "csv", candidates=candidates, stage_events=events
            ),
            store_dir,
        )
        report_df = feeds.weekly_metrics_incremental(spark, store_dir, store_dir)
        assert collect_tuples(report_df, "year_week", "offer", "hired") == [
            ("2025-02", 1, 0),
            (other_week, 0, 1),
        ]
        for target_dir in (copy_dir, store_dir):
            assert set(
                collect_tuples(
                    feeds.upsert_candidates(spark, store_dir, target_dir), "full_name"
                )
            ) == {("New",), (other_name,)}
        assert set(
            collect_tuples(
                feeds.upsert_stage_events(spark, store_dir, store_dir), "stage_name"
            )
        ) == {("Offer",), ("Hired",)}
    files_before = set(tmp_path.rglob("*"))
    for job in (
        feeds.upsert_candidates,
        feeds.upsert_stage_events,
        feeds.weekly_metrics_incremental,
    ):
        job(spark, store_dir, store_dir)
    assert set(tmp_path.rglob("*")) == files_before


def test_weekly_metrics_prunes_partitions_with_invalid_timestamp_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    store_dir = write_store(
        tmp_path,
        stage_events=[
            make_stage_event(1, "Panel", "2025-01-06"),
            make_stage_event(2, "Panel", "2025-01-13"),
        ],
    )
    feeds.weekly_metrics_incremental(spark, store_dir, store_dir)
    (unaffected_file,) = tmp_path.glob("weekly_ledger/*/week=202501/*.parquet")
    unaffected_file.write_bytes(b"damaged for the test, so that reading it would fail")
    feed_file = tmp_path / "event_feed.parquet"
    write_parquet(
        feed_file,
        EVENT_FEED,
        [
            make_change_message(
                1, 1, 1, event_id=2, **make_stage_event(2, "Panel", "tbd")
            )
        ],
    )
    crash_once(monkeypatch, VersionedTable, "publish", after_calls=2)
    with pytest.raises(InjectedCrash):
        feeds.weekly_metrics_incremental(spark, store_dir, store_dir)
    write_parquet(
        feed_file,
        EVENT_FEED,
        [
            make_change_message(
                2, 1, 1, event_id=3, **make_stage_event(3, "Offer", "tbd")
            )
        ],
    )
    report_df = feeds.weekly_metrics_incremental(spark, store_dir, store_dir)
    assert collect_tuples(report_df, "year_week", "interview", "offer") == [
        (None, 0, 1),
        ("2025-01", 1, 0),
        ("2025-02", 1, 0),
    ]


def test_snapshot_changes_compares_raw_values_by_key(spark, tmp_path):
    before = [
        {"full_name": "Ana"},
        {"full_name": "Bo", "applied_at": "2025-01-01"},
        {"full_name": "Cy"},
    ]
    after = [
        before[0],
        before[1] | {"owner": "", "applied_at": "2025-01-01T00:00:00"},
        {"candidate_id": 9},
    ]
    old_dir = write_store(tmp_path / "old", candidates=before)
    new_dir = write_store(tmp_path / "new", candidates=after)
    assert sorted(
        collect_tuples(
            feeds.snapshot_changes(spark, old_dir, new_dir, str(tmp_path / "out"))
        )
    ) == [
        ("candidates", 2, "changed", "owner,applied_at"),
        ("candidates", 3, "removed", None),
        ("candidates", 9, "added", None),
    ]
    change_row = (
        spark.read.parquet(f"{tmp_path}/out/candidates_changes/*")
        .filter("row_id = 3")
        .first()
    )
    assert (change_row.old.full_name, change_row.new) == ("Cy", None)
    assert feeds.snapshot_changes(
        spark, old_dir, old_dir, str(tmp_path / "out")
    ).isEmpty()
