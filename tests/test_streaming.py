"""Compare each stream's final tables with reference SQL over the full input, regardless of batching or order."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from hirelens.plain_sql import load_sql
from hirelens.schemas import CANDIDATES, EVENT_FEED, SCORECARDS, STAGE_EVENTS
from hirelens.sources import versioned
from hirelens.sources.versioned import VersionedTable
from hirelens.streaming import feed, followups, reports
from hirelens.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql
from tests.faults import crash_once
from tests.rows import (
    collect_column,
    make_change_message,
    make_stage_event,
    collect_tuples,
    write_parquet,
)

# Maps each stream to its reference SQL and streaming source tables.
STREAMS = {
    feed.event_ingest: (load_sql("message_verdicts", feed.__package__), [EVENT_FEED]),
    feed.hygiene_monitor: (load_sql("hygiene_windows", feed.__package__), [EVENT_FEED]),
    feed.stale_alerts: (load_sql("stale_alerts", feed.__package__), [EVENT_FEED]),
    reports.weekly_metrics: (load_sql("weekly_metrics"), [STAGE_EVENTS]),
    reports.role_funnel: (load_sql("role_funnel_metrics"), [STAGE_EVENTS]),
    reports.current_stage: (load_sql("latest_stage"), [STAGE_EVENTS]),
    followups.duplicate_applications: (
        load_sql("duplicate_applications", feed.__package__),
        [CANDIDATES],
    ),
    followups.overdue_feedback: (
        load_sql("overdue_feedback", feed.__package__),
        [STAGE_EVENTS, SCORECARDS],
    ),
}

parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


@pytest.fixture
def arrive(tmp_path):
    """Return a function that adds a Parquet file to a table's landing directory under `tmp_path`."""

    def add_file(table, rows) -> None:
        landing_dir = tmp_path / f"{table.name}.parquet"
        write_parquet(landing_dir / "_incomplete", table, rows)
        (landing_dir / "_incomplete").rename(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )

    return add_file


@parametrize_streams
def test_matches_sql_on_sample_tables(spark, sample_dir, stream):
    assert_matches_sql(stream(spark, sample_dir), STREAMS[stream][0], sample_dir)


@parametrize_streams
def test_matches_sql_on_empty_tables(spark, empty_dir, stream):
    assert_matches_sql(stream(spark, empty_dir), STREAMS[stream][0], empty_dir)


@parametrize_streams
def test_matches_sql_on_out_of_order_batches_after_restart_and_crash(
    spark, as_on_a_cluster, awkward_dir, tmp_path, arrive, monkeypatch, stream
):
    reference_sql, streaming_tables = STREAMS[stream]
    tables = generate_edge_case_tables()
    if CANDIDATES not in streaming_tables:
        arrive(CANDIDATES, tables["candidates"])

    def add_batches_and_run(*batch_indices: int):
        for batch_index in batch_indices:
            for table in streaming_tables:
                arrive(table, tables[table.name][batch_index::3])
        return stream(spark, str(tmp_path), str(tmp_path / "out"), Pace(max_files=1))

    add_batches_and_run(0)
    crash_once(monkeypatch, VersionedTable, "publish", after_calls=1)
    with pytest.raises(StreamingQueryException, match="stopped after"):
        add_batches_and_run(1, 2)
    assert_matches_sql(add_batches_and_run(), reference_sql, awkward_dir)


def test_stale_alert_fires_past_threshold_and_is_retracted_by_correction(
    spark, tmp_path, arrive
):
    def ingest_and_get_alerts(*messages: dict) -> list[tuple]:
        arrive(EVENT_FEED, messages)
        return collect_tuples(
            feed.stale_alerts(spark, str(tmp_path), str(tmp_path / "out")),
            "is_open",
            "days_in_stage",
        )

    assert (
        ingest_and_get_alerts(
            make_change_message(
                1, 1, 1, event_id=1, **make_stage_event(1, "Panel", "2026-04-01")
            ),
            make_change_message(2, 8, 8),
        )
        == []
    )
    assert ingest_and_get_alerts(make_change_message(3, 10, 10)) == [(True, 9.0)]
    assert (
        ingest_and_get_alerts(
            make_change_message(
                4,
                3,
                11,
                event_id=1,
                **make_stage_event(1, "Panel", "2026-04-01", "2026-04-03"),
            )
        )
        == []
    )


def test_late_arriving_lower_id_becomes_original_application(spark, tmp_path, arrive):
    def ingest_and_get_duplicates(*candidate_ids: int) -> dict:
        arrive(
            CANDIDATES,
            [
                {"candidate_id": candidate_id, "full_name": "Ana"}
                for candidate_id in candidate_ids
            ],
        )
        return dict(
            followups.duplicate_applications(
                spark, str(tmp_path), str(tmp_path / "out")
            ).collect()
        )

    assert ingest_and_get_duplicates(5, 9) == {9: 5}
    assert ingest_and_get_duplicates(2) == {5: 2, 9: 2}


def test_late_arriving_feedback_submitted_on_time_clears_overdue_panel(
    spark, tmp_path, arrive
):
    def ingest_and_get_overdue_ids(submitted_at: str) -> list[int]:
        arrive(SCORECARDS, [{"candidate_id": 1, "submitted_at": submitted_at}])
        return collect_column(
            followups.overdue_feedback(spark, str(tmp_path), str(tmp_path / "out")),
            "event_id",
        )

    arrive(STAGE_EVENTS, [make_stage_event(1, "Panel", "2025-01-01")])
    assert ingest_and_get_overdue_ids("2025-01-08T00:00:01") == [1]
    assert ingest_and_get_overdue_ids("2025-01-08") == []


def test_processing_time_trigger_picks_up_new_files_until_stopped(
    spark, tmp_path, arrive, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACTION_INTERVAL", 2)
    arrive(STAGE_EVENTS, [make_stage_event(1, "Sourced", "2025-01-01", event_id=0)])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            reports.current_stage,
            spark,
            str(tmp_path),
            pace=Pace(interval="100 milliseconds"),
        )
        while not spark.streams.active and not stream_future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for event_id, label in enumerate(("Panel", "Offer", "Hired"), start=1):
                query.processAllAvailable()
                arrive(
                    STAGE_EVENTS,
                    [make_stage_event(1, label, "2025-01-02", event_id=event_id)],
                )
            # Wait twice: a file listing that started before the last file arrived can end the first wait early.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(stream_future.result(), "current_stage", "n_events") == [
        ("Hired", 4)
    ]
