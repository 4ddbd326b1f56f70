"""Helpers for building small test tables from dictionaries and reading results. Omitted columns default to null."""

import csv
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelens.frames import create_small_df
from hirelens.schemas import (
    CANDIDATE_FEED,
    CSV_RECORDS,
    EVENT_FEED,
    STAGE_EVENTS,
    STORED_TABLES,
    Table,
)

ALL_TABLES = (*STORED_TABLES, CANDIDATE_FEED, EVENT_FEED, CSV_RECORDS)


def assign_default_keys(table: Table, rows: Sequence[Mapping]) -> list[dict]:
    """Return the rows with any missing key set to the 1-based row number."""
    return [
        {table.key: row_number, **row} if table.key else dict(row)
        for row_number, row in enumerate(rows, start=1)
    ]


def create_table_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    return create_small_df(spark, assign_default_keys(table, rows), table.schema)


def create_df_from_ddl(
    spark: SparkSession, ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return create_small_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def make_stage_event(
    candidate_id: int,
    stage_label: str,
    entered: str | None = None,
    exited: str | None = None,
    **extra_fields,
) -> dict:
    timestamps = {"entered_stage_at": entered, "exited_stage_at": exited}
    return {
        "candidate_id": candidate_id,
        "stage_name": stage_label,
        **timestamps,
        **extra_fields,
    }


def make_change_message(
    message_id: int,
    changed_day: int,
    received_day: int,
    is_deleted: bool = False,
    **row,
) -> dict:
    """Build a CDC message. `changed_day` and `received_day` are days of April 2026."""
    changed_at, received_at = (
        datetime(2026, 4, day, tzinfo=UTC) for day in (changed_day, received_day)
    )
    return dict(
        row,
        message_id=message_id,
        changed_at=changed_at,
        received_at=received_at,
        is_deleted=is_deleted,
    )


def create_events_df(spark: SparkSession, *events: tuple) -> DataFrame:
    """Create a stage events DataFrame from tuples of candidate ID, stage label and optional entry and exit times."""
    return create_table_df(
        spark, STAGE_EVENTS, *(make_stage_event(*values) for values in events)
    )


def write_parquet(path: Path, table: Table, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(
            assign_default_keys(table, rows), to_arrow_schema(table.schema)
        ),
        path,
    )


def write_store(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write every table to `folder` as plain Parquet and return the path. Omitted tables are written empty."""
    for table in ALL_TABLES:
        write_parquet(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, ())
        )
    return str(folder)


def write_csv_delivery(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write one spreadsheet-style CSV file per stored table to `folder` and return the path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in STORED_TABLES:
        with open(
            folder / f"{table.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, table.columns, lineterminator="\n")
            writer.writeheader()
            writer.writerows(
                assign_default_keys(table, rows_by_table.get(table.name, ()))
            )
    return str(folder)


def read_csv_dataset(folder: Path) -> list[dict]:
    """Read the rows of a CSV dataset in file order, as a non-Spark consumer would."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def split_csv_records_brute_force(text: str) -> list[tuple]:
    """Return the starting line number, line count and text of each CSV record by trying every range of lines."""
    field_pattern, lines, records, start = (
        r'(?:"(?:[^"]|"")*"|[^",\n]*)',
        text.split("\n"),
        [],
        1,
    )
    while start < len(lines):
        spans = (
            "\n".join(lines[start:end]).removesuffix("\r")
            for end in range(start + 1, len(lines) + 1)
        )
        record = next(
            (
                span
                for span in spans
                if re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", span)
            ),
            lines[start].removesuffix("\r"),
        )
        records += [(start + 1, record.count("\n") + 1, record)] if record else []
        start += record.count("\n") + 1
    return records


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]
