"""Helpers for comparing a job's result with a DuckDB query over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def run_sql(query: str, folder: Path | str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def sql_rows(query: str, folder: Path | str) -> list[tuple]:
    return _to_rows(run_sql(query, folder))


def _to_rows(table: pyarrow.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(_to_rows(table), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(result: DataFrame, query: str, folder: Path | str) -> None:
    """Assert that `result` has the same column names, types and rows as the query output, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(query, folder)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
