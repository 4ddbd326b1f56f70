"""Tests for full loads, gated loads, quarantine handling and the resumable CSV-to-dashboard pipeline."""

from collections import Counter

import pytest

from hirelens.operators.constraints import constraint_violations
from hirelens.plans import exports, loading, refresh
from hirelens.schemas import STORED_TABLES
from hirelens.sources.store import Store
from tests.rows import (
    collect_column,
    read_csv_dataset,
    make_stage_event,
    collect_tuples,
    write_csv_delivery,
    write_store,
)

VALID_TABLES = {
    "job_roles": [{"role_name": "Analyst", "status": "Open"}],
    "candidates": [
        {"full_name": ' Ana "Al"\n', "target_role": "Analyst", "owner": "N/A"},
        {"full_name": "Bo"},
    ],
    "stage_events": [
        make_stage_event(1, "Sourced", "2025-01-01", "2025-01-10"),
        make_stage_event(1, "Panel"),
        make_stage_event(2, "Sourced"),
    ],
    "scorecards": [{"candidate_id": 1, "score": 4}],
    "market_map": [{}, {}],
}
ROW_COUNTS = [1, 2, 3, 1, 2]
INVALID_TABLES = VALID_TABLES | {
    "job_roles": [{"role_id": None, "role_name": None}],
    "stage_events": [
        make_stage_event(1, "Panel", event_id=2),
        make_stage_event(9, "NA"),
        make_stage_event(9, "Panel"),
        make_stage_event(2, "Panel"),
    ],
}


def read_store_contents(spark, store_dir) -> dict[str, Counter]:
    return {
        name: Counter(df.collect())
        for name, df in Store(spark, store_dir).read_all().items()
    }


def make_raw_records(table_name: str, header: str, *lines: str) -> list[dict]:
    file_metadata = {
        "table_name": table_name,
        "file_name": f"{table_name}.csv",
        "header_line": header,
    }
    return [file_metadata | {"record_line": line} for line in lines]


def test_load_tables_is_idempotent(spark, tmp_path):
    csv_dir = write_csv_delivery(tmp_path / "csv", **VALID_TABLES)
    store_dir = str(tmp_path / "store")
    summary_df = loading.load_tables(spark, csv_dir, store_dir)
    assert collect_tuples(summary_df) == [
        ("job_roles", 1, 5, 0, 1),
        ("candidates", 2, 19, 0, 2),
        ("stage_events", 3, 10, 0, 3),
        ("scorecards", 1, 5, 0, 1),
        ("market_map", 2, 14, 0, 2),
    ]
    loaded_tables = read_store_contents(spark, store_dir)
    assert sorted(row.full_name for row in loaded_tables["candidates"]) == [
        ' Ana "Al"\n',
        "Bo",
    ]
    assert collect_tuples(
        loading.load_tables(spark, csv_dir, store_dir)
    ) == collect_tuples(summary_df)
    assert read_store_contents(spark, store_dir) == loaded_tables


def test_rejected_load_counts_each_invalid_row_once_and_leaves_store_unchanged(
    spark, tmp_path
):
    store_dir = tmp_path / "store"
    loading.load_tables(
        spark, write_csv_delivery(tmp_path / "sound", **VALID_TABLES), str(store_dir)
    )
    files_before = set(store_dir.rglob("*"))
    summary_df = loading.load_tables(
        spark, write_csv_delivery(tmp_path / "broken", **INVALID_TABLES), str(store_dir)
    )
    assert collect_tuples(summary_df, "n_violations", "n_loaded") == [
        (1, 0),
        (0, 0),
        (3, 0),
        (0, 0),
        (0, 0),
    ]
    assert set(store_dir.rglob("*")) == files_before


def test_missing_file_fails_load_before_any_write(spark, tmp_path):
    (tmp_path / "job_roles.csv").write_text("role_id,role_name\n1,Analyst\n")
    with pytest.raises(FileNotFoundError, match="no CSV file for candidates"):
        loading.load_tables(spark, str(tmp_path), str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_export_and_load_round_trip(spark, tmp_path):
    source_dir = write_store(tmp_path / "source", **VALID_TABLES)
    csv_dir = str(tmp_path / "csv")
    store_dir = str(tmp_path / "store")
    assert (
        collect_column(exports.export_tables(spark, source_dir, csv_dir), "n")
        == ROW_COUNTS
    )
    assert (
        collect_column(loading.load_tables(spark, csv_dir, store_dir), "n_loaded")
        == ROW_COUNTS
    )
    assert (
        read_store_contents(spark, store_dir)["stage_events"]
        == read_store_contents(spark, source_dir)["stage_events"]
    )


def test_table_reset_truncates_tables_and_preserves_schemas(spark, tmp_path):
    store = Store(spark, write_store(tmp_path, **VALID_TABLES))
    assert collect_column(loading.table_reset(spark, store.path), "n") == [0] * 5
    assert all(store.read(table).schema == table.schema for table in STORED_TABLES)


def test_gated_load_accepts_valid_records_and_rejects_subsequent_invalid_delivery(
    spark, tmp_path, awkward_dir
):
    records = make_raw_records(
        "candidates",
        "full_name,candidate_id,years_experience",
        "Ana,1,4.0",
        "Bo,2,1,surplus",
    )
    records += make_raw_records(
        "stage_events", "event_id,candidate_id,stage_name", "5,1,Panel"
    )
    store = Store(spark, tmp_path / "store")
    assert (
        collect_column(
            loading.gated_load(
                spark, write_store(tmp_path, csv_records=records), store.path
            ),
            "n",
        )
        == [0] * 11
    )
    assert (
        sum(collect_column(loading.gated_load(spark, awkward_dir, store.path), "n")) > 0
    )
    assert collect_tuples(
        store.candidates, "candidate_id", "full_name", "years_experience"
    ) == [(1, "Ana", 4)]


def test_every_record_is_loaded_without_violations_or_quarantined(
    spark, tmp_path, awkward_dir
):
    store = Store(spark, tmp_path)
    for _ in range(2):
        verdict_counts = Counter(
            collect_column(
                loading.load_with_quarantine(spark, awkward_dir, store.path), "verdict"
            )
        )
    assert collect_column(constraint_violations(store.read_all()), "n") == [0] * 11
    assert sum(df.count() for df in store.read_all().values()) == verdict_counts.pop(
        "loaded"
    )
    quarantine_df = store.read(loading.QUARANTINE)
    assert (
        Counter(collect_column(quarantine_df.drop("line_no").dropna(), "verdict"))
        == verdict_counts
    )
    assert set(verdict_counts) == {
        "unknown_table",
        "malformed",
        "missing_required",
        "duplicate_key",
        "orphan",
    }


def test_pipeline_resumes_after_stop_and_after_failure(spark, tmp_path, monkeypatch):
    dirs = (
        write_csv_delivery(tmp_path / "csv", **VALID_TABLES),
        str(tmp_path / "store"),
        str(tmp_path / "out"),
    )
    assert refresh.end_to_end_refresh(spark, *dirs, max_steps=2).count() == 2
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(exports.rollups, "kpi_summary", lambda *tables: 1 / 0)
        refresh.end_to_end_refresh(spark, *dirs)
    files_before = set(tmp_path.rglob("part-*"))

    steps_df = refresh.end_to_end_refresh(spark, *dirs)
    assert collect_column(steps_df, "run_no") == [1] * 2 + [2] * 6 + [3] * 3
    assert collect_column(steps_df, "n_rows") == [*ROW_COUNTS, 1, 1, 8, 11, 1, 1]
    assert files_before < set(tmp_path.rglob("part-*"))
    assert collect_tuples(refresh.end_to_end_refresh(spark, *dirs)) == collect_tuples(
        steps_df
    )

    for name in collect_column(
        exports.report_refresh(spark, dirs[1], str(tmp_path / "direct")), "report"
    ):
        assert read_csv_dataset(tmp_path / "out" / name) == read_csv_dataset(
            tmp_path / "direct" / name
        )


def test_pipeline_restarts_on_changed_delivery_and_skips_rejected_delivery(
    spark, tmp_path
):
    dirs = (
        write_csv_delivery(tmp_path / "csv", **VALID_TABLES),
        str(tmp_path / "store"),
        str(tmp_path / "out"),
    )
    refresh.end_to_end_refresh(spark, *dirs, max_steps=5)
    loaded_tables = read_store_contents(spark, dirs[1])
    write_csv_delivery(tmp_path / "csv", **INVALID_TABLES)
    assert refresh.end_to_end_refresh(spark, *dirs).isEmpty()
    assert read_store_contents(spark, dirs[1]) == loaded_tables and not list(
        (tmp_path / "out").rglob("*.csv")
    )
    write_csv_delivery(tmp_path / "csv")
    assert collect_tuples(refresh.end_to_end_refresh(spark, *dirs, max_steps=1)) == [
        ("job_roles", 1, 0, 1)
    ]


def test_triage_loads_valid_records_and_quarantines_invalid_with_file_and_line(
    spark, tmp_path
):
    # These malformed files are synthetic test data.
    file_contents = {
        "candidates_b.csv": "full_name,candidate_id\nAgain,1\nEd,5\n",
        "candidates_a.csv": 'candidate_id,full_name\r\n1,"Ana\r\nLi"\r\n\r\n2,"Bo\r\n3,\r\n',
        "stage_events.csv": "event_id,candidate_id,stage_name\n1,1,Panel\n2,2,Panel",
        "memo.csv": "note\nhello\n",
    }
    csv_dir = tmp_path / "csv"
    store = Store(spark, tmp_path / "out")
    csv_dir.mkdir()
    for name, text in file_contents.items():
        (csv_dir / name).write_bytes(text.encode())
    for _ in range(2):
        classified_rows = sorted(
            collect_tuples(loading.triage_csv_delivery(spark, str(csv_dir), store.path))
        )
    assert classified_rows == [
        ("candidates", "candidates_a.csv", 2, 2, '1,"Ana\r\nLi"', "loaded"),
        ("candidates", "candidates_a.csv", 5, 1, '2,"Bo', "malformed"),
        ("candidates", "candidates_a.csv", 6, 1, "3,", "missing_required"),
        ("candidates", "candidates_b.csv", 2, 1, "Again,1", "duplicate_key"),
        ("candidates", "candidates_b.csv", 3, 1, "Ed,5", "loaded"),
        ("memo", "memo.csv", 2, 1, "hello", "unknown_table"),
        ("stage_events", "stage_events.csv", 2, 1, "1,1,Panel", "loaded"),
        ("stage_events", "stage_events.csv", 3, 1, "2,2,Panel", "orphan"),
    ]
    quarantined_rows = collect_tuples(
        store.read(loading.QUARANTINE), "file_name", "line_no", "record_line", "verdict"
    )
    assert sorted(quarantined_rows) == [
        (*row[1:3], *row[4:]) for row in classified_rows if row[5] != "loaded"
    ]
    assert sorted(collect_tuples(store.candidates, "candidate_id", "full_name")) == [
        (1, "Ana\r\nLi"),
        (5, "Ed"),
    ]
    assert [
        row["n_malformed"]
        for row in read_csv_dataset(tmp_path / "out" / "csv_file_audit")
    ] == ["1", "0", "0", "0"]
    assert (
        sum(
            int(row["n"])
            for row in read_csv_dataset(tmp_path / "out" / "constraint_violations")
        )
        == 3
    )
    for job in (loading.gated_load, loading.csv_file_audit, loading.read_candidate_csv):
        assert sorted(collect_tuples(job(spark, str(csv_dir)))) == sorted(
            collect_tuples(job(spark, store.path))
        )
