"""Tests for table storage, the journal and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, raise_error, upper

from hirelens.plans.audits import obsolete_folders
from hirelens.schemas import CANDIDATES, INTEGER, TEXT, schema_of
from hirelens.sources import versioned
from hirelens.sources.files import FileSystemClient
from hirelens.sources.journal import Journal
from hirelens.sources.scratch import materialize, release, get_checkpoint_dir, tidy
from hirelens.sources.store import Store
from hirelens.sources.versioned import DELETED, VersionedTable
from tests.rows import (
    collect_column,
    create_table_df,
    create_df_from_ddl,
    collect_tuples,
    write_store,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), schema_of(key=INTEGER, value=TEXT), ["key"]
    )


def create_changes_df(spark, *rows):
    """Create a DataFrame of changes from (key, value) pairs. A null value marks the key as deleted."""
    return create_df_from_ddl(spark, "key long, value string", rows).withColumn(
        DELETED, isnull("value")
    )


def test_merge_upserts_deletes_and_reinserts_rows(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.merge(create_changes_df(spark, (1, "a"), (2, "b"), (None, "c"), (9, None)))
    table.merge(create_changes_df(spark, (1, None), (3, "d"), (None, "e")))
    table.merge(create_changes_df(spark, (1, "f"), (3, None)))
    assert dict(table.read().collect()) == {1: "f", 2: "b", None: "e"}
    assert dict(table.read(before=2).collect()) == {2: "b", 3: "d", None: "e"}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_changes_df(spark, (1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn(
                "value", raise_error(lit("disk full")).cast("string")
            )
        )
    assert collect_tuples(table.read()) == [(1, "a")]


def test_replacing_table_from_itself_preserves_earlier_snapshot(spark, table):
    table.replace(create_changes_df(spark, (1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", upper("value")))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [(1, "a")],
        [(1, "A")],
    )


def test_appending_same_batch_is_idempotent(spark, tmp_path):
    log_table = VersionedTable(spark, str(tmp_path), schema_of(key=INTEGER, value=TEXT))
    for version in (0, 0, 1, 1, 2):
        log_table.merge(create_changes_df(spark, (7, f"batch {version}")), version)
    assert sorted(collect_column(log_table.read(), "value")) == [
        "batch 0",
        "batch 1",
        "batch 2",
    ]


def test_compaction_preserves_rows_and_makes_older_folders_obsolete(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACTION_INTERVAL", 3)
    for version in range(5):
        table.merge(create_changes_df(spark, (version, "new"), (version - 2, None)))
    assert sorted(collect_column(table.read(), "key")) == [3, 4]
    obsolete_names = [
        Path(folder).name
        for folder in collect_column(obsolete_folders(spark, str(tmp_path)), "folder")
    ]
    assert [name[:8] for name in obsolete_names] == ["00000000", "00000001", "00000002"]
    assert not any(
        name in file for name in obsolete_names for file in table.read().inputFiles()
    )


def test_small_changes_do_not_rewrite_a_large_table(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACTION_INTERVAL", 2)
    table.replace(
        spark.range(20_000).select(
            col("id").alias("key"), F.hash("id").cast("string").alias("value")
        )
    )
    for key in range(4):
        table.merge(create_changes_df(spark, (key, None)))
    assert table.read().count() == 19_996
    assert len(list(tmp_path.glob("table/*-full-*"))) == 1


def test_merge_leaves_source_parquet_file_unchanged(spark, tmp_path):
    store = Store(spark, write_store(tmp_path, candidates=[{"full_name": "Ana"}]))
    original_bytes = (tmp_path / "candidates.parquet").read_bytes()
    store.table(CANDIDATES).merge(
        create_table_df(spark, CANDIDATES, {"candidate_id": 2, "full_name": "Bo"})
    )
    assert sorted(collect_column(store.candidates, "full_name")) == ["Ana", "Bo"]
    assert (tmp_path / "candidates.parquet").read_bytes() == original_bytes


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table candidates"):
        Store(spark, tmp_path).read(CANDIDATES)


def test_file_system_client_removes_only_folders_it_created(spark, tmp_path):
    fs = FileSystemClient(spark)
    with pytest.raises(FileExistsError):
        fs.make_folder(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.remove_own_folder(str(tmp_path))
    fs.make_folder(str(tmp_path / "new"))
    fs.remove_own_folder(str(tmp_path / "new"))
    assert list(tmp_path.iterdir()) == []


def test_journal_entries_persist_across_instances(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).last() == {}
    for step in ("load", "exporté"):
        Journal(spark, str(tmp_path)).record(step=step)
    assert Journal(spark, str(tmp_path)).entries() == [
        {"step": "load"},
        {"step": "exporté"},
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("keys", [["key"], []])
def test_active_folder_count_stays_bounded_over_many_merges(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(versioned, "COMPACTION_SHARE", float("inf"))
    table = VersionedTable(
        spark, str(tmp_path), schema_of(key=INTEGER, value=TEXT), keys
    )
    for version in range(50):
        table.merge(create_changes_df(spark, (version % 20, f"v{version}")))
        assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 9
    assert sorted(collect_tuples(table.read())) == sorted(
        (n % 20, f"v{n}") for n in range(30 if keys else 0, 50)
    )
    assert len(table.obsolete_folders()) == 45


def test_last_write_wins_for_same_version(spark, table):
    for version, value in ((0, "a"), (1, "b"), (1, "c"), (1, "d")):
        table.merge(create_changes_df(spark, (1, value)), version)
    assert collect_tuples(table.read()) == [(1, "d")]


def test_tidy_removes_intermediate_checkpoints_and_keeps_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    result_df = tidy(lambda df: materialize(materialize(df)).filter("id > 0"))(input_df)
    assert (
        input_df.count(),
        result_df.count(),
        len(set(checkpoint_dir.iterdir()) - initial_paths),
    ) == (3, 2, 1)
    release(result_df, spark.range(3))
    assert set(checkpoint_dir.iterdir()) == initial_paths
