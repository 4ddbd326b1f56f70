"""Table-level primary key, not-null and foreign key checks, since Parquet does not enforce constraints.

The checks take a mapping of table name to DataFrame. The three `*_violations` checks return (`table_name`,
`column_name`, `constraint_name`, `n`), with one row per constraint.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from hirelens.frames import union_all
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.schemas import STORED_TABLES, Table

Tables = Mapping[str, DataFrame]


def _build_violation_report(
    df: DataFrame, table: Table, constraint: str, counts: Mapping[str, Column]
) -> DataFrame:
    totals = df.agg(
        *(zeroifnull(count).alias(column) for column, count in counts.items())
    )
    return totals.unpivot([], list(counts), "column_name", "n").select(
        lit(table.name).alias("table_name"),
        "column_name",
        lit(constraint).alias("constraint_name"),
        "n",
    )


def primary_key_violations(tables: Tables) -> DataFrame:
    """Count rows with a null primary key, plus duplicates beyond the first row for each key."""
    reports = []
    for table in STORED_TABLES:
        if table.key:
            violation_count = F.sum("count") - F.count(table.key)
            per_key = tables[table.name].groupBy(table.key).count()
            reports.append(
                _build_violation_report(
                    per_key, table, "primary_key", {table.key: violation_count}
                )
            )
    return union_all(*reports)


def not_null_violations(tables: Tables) -> DataFrame:
    """Count nulls in required columns."""
    reports = []
    for table in STORED_TABLES:
        if table.required:
            null_counts = {name: count_if(isnull(name)) for name in table.required}
            reports.append(
                _build_violation_report(
                    tables[table.name], table, "not_null", null_counts
                )
            )
    return union_all(*reports)


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return each non-null `key` in `children` that is missing from `parents`, with its row count `n_orphans`.

    Uses a union and aggregation to avoid skew: an anti join would send all rows of one parent to a single task.
    """
    combined = union_all(
        children.select(key).dropna(), parents.select(key, lit(True).alias("is_parent"))
    )
    per_key = combined.groupBy(key).agg(
        F.count("*").alias("n_orphans"), bool_or("is_parent").alias("is_known")
    )
    return per_key.filter(isnull("is_known")).drop("is_known")


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Count rows that reference a nonexistent parent."""
    reports = []
    for table in STORED_TABLES:
        if table.parent:
            key = table.parent_key
            orphan_keys = find_orphan_keys(
                tables[table.name], tables[table.parent.name], key
            )
            reports.append(
                _build_violation_report(
                    orphan_keys, table, "foreign_key", {key: F.sum("n_orphans")}
                )
            )
    return union_all(*reports)


def constraint_violations(tables: Tables) -> DataFrame:
    return union_all(
        primary_key_violations(tables),
        not_null_violations(tables),
        foreign_key_violations(tables),
    )


def is_missing_required(table: Table) -> Column:
    """Match rows where the primary key or any required column is null."""
    required_columns = [table.key, *table.required] if table.key else table.required
    return reduce(lambda acc, name: acc | isnull(name), required_columns, lit(False))


def count_violating_rows(tables: Tables, table: Table) -> int:
    """Count rows that violate at least one constraint, including every row that shares a duplicate key."""
    if not table.key:
        return 0
    df = tables[table.name]
    is_invalid = is_missing_required(table)
    if table.parent:
        orphan_keys = find_orphan_keys(df, tables[table.parent.name], table.parent_key)
        df = salted_lookup_join(
            df, orphan_keys, [table.parent_key], spread_by=table.key, how="left"
        )
        is_invalid = is_invalid | isnotnull("n_orphans")
    per_key = df.groupBy(table.key).agg(
        F.count("*").alias("n_rows"), bool_or(is_invalid).alias("faulty")
    )
    violations = per_key.filter(col("faulty") | (col("n_rows") > 1))
    return violations.agg(zeroifnull(F.sum("n_rows"))).first()[0]
