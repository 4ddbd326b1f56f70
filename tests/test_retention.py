"""Tests for purging candidates whose retention period has expired."""

import pytest

from hirelens.plans import retention
from hirelens.sources.store import Store
from hirelens.sources.versioned import VersionedTable
from tests.faults import InjectedCrash, crash_once
from tests.rows import collect_column, make_stage_event, collect_tuples, write_store

TABLES = {
    "candidates": [
        {"applied_at": day}
        for day in ("tbd", "2024-01-01", "2024-01-01", "2025-04-01", None)
    ],
    "stage_events": [
        make_stage_event(1, "Panel", "2025-01-01", "2025-03-31T23:59:59"),
        make_stage_event(1, "hired"),
        make_stage_event(2, "Hired", "2024-02-01"),
        make_stage_event(99, "Panel", "2024-02-01"),
    ],
    "scorecards": [
        {"candidate_id": 1},
        {"candidate_id": 3, "submitted_at": "2025-06-01"},
    ],
}


@pytest.mark.parametrize("n_writes", [None, 2, 4])
def test_purge_gives_same_result_when_retried_after_crash(
    spark, tmp_path, monkeypatch, n_writes
):
    store = Store(spark, write_store(tmp_path, **TABLES))
    if n_writes:
        crash_once(monkeypatch, VersionedTable, "publish", after_calls=n_writes)
        with pytest.raises(InjectedCrash):
            retention.purge_expired_candidates(spark, store.path, store.path)
    retention.purge_expired_candidates(spark, store.path, store.path)
    remaining_ids = [
        sorted(collect_column(df, "candidate_id"))
        for df in (store.candidates, store.events, store.scorecards)
    ]
    assert remaining_ids == [[2, 3, 4, 5], [2, 99], [3]]
    assert collect_tuples(store.read(retention.PURGE_LOG)) == [(1, 2, 1)]
    assert f"{store.path}/candidates.parquet" in collect_column(
        retention.superseded_copies(spark, store.path), "path"
    )


def test_purge_to_new_target_leaves_no_superseded_copies_and_is_idempotent(
    spark, tmp_path
):
    target_dir = str(tmp_path / "purged")
    retention.purge_expired_candidates(
        spark, write_store(tmp_path, **TABLES), target_dir
    )
    assert retention.superseded_copies(spark, target_dir).isEmpty()
    assert not any(
        collect_column(
            retention.purge_expired_candidates(spark, target_dir, target_dir), "purged"
        )
    )
    assert collect_tuples(Store(spark, target_dir).read(retention.PURGE_LOG)) == [
        (1, 2, 1)
    ]
