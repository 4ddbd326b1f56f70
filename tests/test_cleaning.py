"""Tests for data cleaning and the jobs that rewrite stored tables."""

from collections import Counter

from hirelens.operators import cleaning, hygiene
from hirelens.plans import audits, cleanup
from hirelens.schemas import CANDIDATES, SCORECARDS, STAGE_EVENTS
from hirelens.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    collect_column,
    create_events_df,
    create_table_df,
    read_csv_dataset,
    collect_tuples,
    write_store,
)

RAW_CANDIDATES = [
    "target_role,full_name,current_company,candidate_id,years_experience,export.tag",
    "Analyst, Ana ,NA,10,4.0,later",
    "Analyst,Ana,,9,many,kept",
    "Analyst,Ana,,x,1,no id",
    "Analyst,ana,,11,3.5,other case",
    "Analyst,Bo,,12,1,surplus,field",
]
RAW_EVENTS = ["event_id,stage_name,export.tag", "1, Panel ,a", "2,panel,b", "3"]


def test_three_duplicates_count_as_one_group_and_two_removed_rows(spark):
    rows = [
        {"candidate_id": key, "full_name": "Ana", "owner": f" {key}"}
        for key in (9, 2, 5)
    ]
    duplicates_df = create_table_df(spark, CANDIDATES, *rows)
    assert collect_tuples(hygiene.duplicate_groups(duplicates_df)) == [
        ("Ana", None, None, 3)
    ]
    assert collect_tuples(
        cleaning.clean_candidates(duplicates_df), "candidate_id", "owner", "target_role"
    ) == [(2, "2", "")]
    assert collect_column(
        cleaning.cleaning_report(duplicates_df, create_events_df(spark)), "n"
    ) == [2, 0]


def test_clean_candidates_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.clean_candidates(Store(spark, awkward_dir).candidates)
    assert sorted(cleaning.clean_candidates(cleaned_df).collect()) == sorted(
        cleaned_df.collect()
    )


def test_every_event_is_either_clean_or_invalid(spark, awkward_dir):
    events_df = Store(spark, awkward_dir).events.unionByName(
        create_events_df(spark, (1, None))
    )
    combined_df = cleaning.clean_events(events_df).unionByName(
        cleaning.get_invalid_events(events_df)
    )
    assert Counter(collect_column(combined_df, "event_id")) == Counter(
        collect_column(events_df, "event_id")
    )


def test_raw_files_and_records_produce_same_output_and_preserve_extra_columns(
    spark, tmp_path
):
    records = []
    for name, (header, *lines) in {
        "candidates": RAW_CANDIDATES,
        "stage_events": RAW_EVENTS,
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines]))
        records += [
            {"table_name": name, "header_line": header, "record_line": line}
            for line in lines
        ]
    output_dir = tmp_path / "out"

    for raw_dir in (
        str(tmp_path),
        write_store(tmp_path / "records", csv_records=records),
    ):
        assert dict(
            cleanup.clean_and_validate(spark, raw_dir, str(output_dir)).collect()
        ) == {
            "candidates_clean": 2,
            "candidates_duplicates_removed": 2,
            "events_clean": 1,
            "invalid_stage_events": 2,
            "malformed_records": 1,
        }
        candidates = read_csv_dataset(output_dir / "candidates_clean")
        assert [
            (row["candidate_id"], row["years_experience"], row["export.tag"])
            for row in candidates
        ] == [
            ("9", "", "kept"),
            ("11", "3.5", "other case"),
        ]
        assert [
            row["stage_name"] for row in read_csv_dataset(output_dir / "events_clean")
        ] == ["Panel"]
        assert [
            row["export.tag"]
            for row in read_csv_dataset(output_dir / "invalid_stage_events")
        ] == ["b", ""]


def test_in_place_stage_sync_is_idempotent(spark, tmp_path):
    store_dir = write_store(tmp_path, **generate_edge_case_tables())
    first_result = sorted(
        cleanup.sync_current_stage(spark, store_dir, store_dir).collect()
    )
    assert (
        sorted(cleanup.sync_current_stage(spark, store_dir, store_dir).collect())
        == first_result
    )
    assert sorted(Store(spark, store_dir).candidates.collect()) == first_result


def test_in_place_duplicate_merge_preserves_child_rows_and_creates_no_orphans(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    store = Store(spark, write_store(tmp_path, **tables))
    orphans = sorted(audits.foreign_key_violations(spark, store.path).collect())
    summary_df = cleanup.merge_duplicate_candidates(spark, store.path, store.path)

    assert sorted(audits.foreign_key_violations(spark, store.path).collect()) == orphans
    id_mapping = dict(store.read(cleanup.MERGED_IDS).collect())
    assert id_mapping and all(
        survivor_id < removed_id for removed_id, survivor_id in id_mapping.items()
    )
    assert sorted(collect_column(store.candidates, "candidate_id")) == sorted(
        collect_column(summary_df, "candidate_id")
    )
    for table in (STAGE_EVENTS, SCORECARDS):
        original_ids = {
            row[table.key]: row["candidate_id"] for row in tables[table.name]
        }
        remapped_ids = {
            key: id_mapping.get(candidate_id, candidate_id)
            for key, candidate_id in original_ids.items()
        }
        assert (
            dict(collect_tuples(store.read(table), table.key, "candidate_id"))
            == remapped_ids
        )
