"""Jobs that load the store from CSV, either all-or-nothing or with invalid records quarantined."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.types import StructType

from hirelens.frames import create_empty_df, create_small_df, union_all
from hirelens.operators import constraints, records
from hirelens.operators.counts import table_counts
from hirelens.plans.inputs import read_raw_records
from hirelens.schemas import (
    CANDIDATES,
    CSV_RECORDS,
    INTEGER,
    STORED_TABLES,
    TEXT,
    Table,
    schema_of,
)
from hirelens.session import run_in_parallel
from hirelens.sources.csv_files import publish_csv
from hirelens.sources.deliveries import read_delivery
from hirelens.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from hirelens.sources.store import Store
from hirelens.sources.versioned import Version, VersionedTable, new_origin_id

QUARANTINE = Table(
    "quarantined_records",
    StructType(
        CSV_RECORDS.schema.fields + schema_of(line_no=INTEGER, verdict=TEXT).fields
    ),
    key="record_id",
)

_LOAD_SUMMARY_SCHEMA = schema_of(
    table_name=TEXT,
    n_rows=INTEGER,
    n_null_fields=INTEGER,
    n_violations=INTEGER,
    n_loaded=INTEGER,
)


@dataclass(frozen=True)
class _StagedTable:
    table: VersionedTable
    version: Version
    n_rows: int
    n_null_fields: int


class StagedLoad:
    """A CSV delivery staged alongside the stored tables, not visible to readers until published.

    The CSV is parsed and written once. Constraints are then validated on the Parquet copy, reading only the
    key columns. Publishing moves no data.
    """

    def __init__(
        self, store: Store, csv_dir: str, tables: Sequence[Table] = STORED_TABLES
    ):
        self._store = store
        with scratch_scope():
            records_df = read_delivery(store.spark, csv_dir, tables)
            staged = run_in_parallel(
                store.spark, lambda table: self._stage(table, records_df), tables
            )
        self.staged = {table.name: result for table, result in zip(tables, staged)}
        self.tables = {table.name: self._future_rows(table) for table in STORED_TABLES}
        self.is_sound = (
            not constraints.constraint_violations(self.tables)
            .agg(F.sum("n"))
            .first()[0]
        )

    def publish(self, table: Table) -> None:
        if not self.is_sound:
            raise ValueError("a load that violates constraints cannot be published")
        staged = self.staged[table.name]
        staged.table.publish(staged.version, new_origin_id())

    def settle(self) -> None:
        """Publish the staged versions, parent tables first, if validation passed. Otherwise discard them."""
        for staged in self.staged.values():
            if self.is_sound:
                staged.table.publish(staged.version, new_origin_id())
            else:
                staged.table.discard(staged.version)

    def _stage(self, table: Table, records_df: DataFrame) -> _StagedTable:
        observation = Observation()
        target_table = self._store.table(table)
        parsed_df = records.parse_strict_rows(records_df, table)
        n_null_fields = sum(count_if(isnull(name)) for name in table.columns)
        observed_df = parsed_df.observe(
            observation,
            count("*").alias("n_rows"),
            n_null_fields.alias("n_null_fields"),
        )
        return _StagedTable(
            target_table, target_table.stage(observed_df), **observation.get
        )

    def _future_rows(self, table: Table) -> DataFrame:
        staged = self.staged.get(table.name)
        return staged.table.scan(staged.version) if staged else self._store.read(table)


def table_reset(spark: SparkSession, target_dir: str) -> DataFrame:
    """Reset a store to five empty tables with their declared schemas."""
    store = Store(spark, target_dir)
    for table in reversed(STORED_TABLES):
        store.table(table).replace(
            create_empty_df(spark, table.schema), origin=new_origin_id()
        )
    return table_counts(store.read_all())


def load_tables(
    spark: SparkSession, csv_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the five stored tables with a CSV delivery, unless any row violates a constraint.

    Returns per-table counts of rows read, null fields, violating rows and rows loaded. If the load is rejected,
    `n_loaded` is 0 for every table. A malformed record raises an error that identifies its file and line.
    """
    store = Store.or_scratch(spark, target_dir)
    load = StagedLoad(store, csv_dir)
    n_violations = {
        table.name: (
            0 if load.is_sound else constraints.count_violating_rows(load.tables, table)
        )
        for table in STORED_TABLES
    }
    load.settle()

    def build_summary_row(table: Table) -> dict:
        return {
            "table_name": table.name,
            "n_rows": load.staged[table.name].n_rows,
            "n_null_fields": load.staged[table.name].n_null_fields,
            "n_violations": n_violations[table.name],
            "n_loaded": store.read(table).count() if load.is_sound else 0,
        }

    return create_small_df(
        spark,
        run_in_parallel(spark, build_summary_row, STORED_TABLES),
        _LOAD_SUMMARY_SCHEMA,
    )


def _find_constraint_violations(keys: DataFrame) -> DataFrame:
    tables = {
        table.name: records.select_constraint_columns(keys, table)
        for table in STORED_TABLES
    }
    return constraints.constraint_violations(tables)


def _load_valid_records(
    records_df: DataFrame, keys: DataFrame, target: Store
) -> DataFrame:
    validation_df = materialize(records.classify_records(keys))
    rejected_df = materialize(
        validation_df.filter(col("verdict") != records.LOADED).drop("table_name")
    )
    accepted_df = records_df.join(rejected_df, "record_id", "left_anti")
    parsed_dfs = {
        table: records.parse_typed_rows(accepted_df, table) for table in STORED_TABLES
    }
    quarantined_df = union_all(
        records_df.join(rejected_df, "record_id"),
        create_empty_df(target.spark, QUARANTINE.schema),
    )
    target.replace_together(parsed_dfs | {QUARANTINE: quarantined_df}, new_origin_id())
    return validation_df


def gated_load(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the well-formed raw records only if all constraints pass, and return violation counts per constraint."""
    records_df = read_raw_records(spark, raw_dir)
    violations_df, metrics = materialize_with_metrics(
        _find_constraint_violations(
            materialize(records.extract_record_keys(records_df))
        ),
        n=F.sum("n"),
    )
    if not metrics["n"]:
        parsed_dfs = {
            table: records.parse_typed_rows(records_df, table)
            for table in STORED_TABLES
        }
        Store.or_scratch(spark, target_dir).replace_together(
            parsed_dfs, new_origin_id()
        )
    return violations_df


def load_with_quarantine(
    spark: SparkSession, raw_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the raw records that satisfy all constraints, and quarantine the rest with a rejection reason.

    Returns the validation result for every record.
    """
    records_df = read_raw_records(spark, raw_dir)
    return _load_valid_records(
        records_df,
        materialize(records.extract_record_keys(records_df)),
        Store.or_scratch(spark, target_dir),
    )


def triage_csv_delivery(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the valid records from a CSV delivery and quarantine the invalid ones with their file name and line number.

    Run this job after a load is rejected. `out_dir` becomes a store with the five tables, the quarantine table
    and the raw `csv_records`, alongside the CSV reports `csv_file_audit` and `constraint_violations`.
    Returns every record with its validation result.
    """
    target = Store.or_scratch(spark, out_dir)
    records_df = target.save(CSV_RECORDS.name, read_delivery(spark, csv_dir))
    keys_df = materialize(records.extract_record_keys(records_df))
    publish_csv(
        records.csv_file_audit(records_df).orderBy("table_name", "file_name"),
        target.path,
        "csv_file_audit",
    )
    publish_csv(
        _find_constraint_violations(keys_df), target.path, "constraint_violations"
    )
    validation_df = _load_valid_records(records_df, keys_df, target).drop("table_name")
    classified_df = records_df.join(validation_df, "record_id")
    return classified_df.select(
        "table_name", "file_name", "line_no", "n_lines", "record_line", "verdict"
    )


def csv_file_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Audit each source file of the raw records for header drift and malformed records."""
    return records.csv_file_audit(read_raw_records(spark, raw_dir))


def read_candidate_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parse the raw candidate records into typed rows, flagging the malformed ones."""
    return records.read_candidate_csv(read_raw_records(spark, raw_dir, [CANDIDATES]))
