"""Parse and validate a CSV export stored as one raw record per row.

Every record includes its file's header, so fields can be looked up by column name without a shuffle.
A record is malformed if its quoting is invalid or it has more fields than its header.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    assert_true,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from hirelens.frames import (
    collect_distinct_values,
    union_all,
    with_columns_computed_once,
)
from hirelens.functions import quoted_col
from hirelens.functions.csv_fields import (
    get_field_by_name,
    field_text,
    parse_header_names,
    split_fields,
)
from hirelens.functions.numbers import to_id, to_integer
from hirelens.operators.cleaning import CANDIDATE_NUMERIC_COLUMNS, coerce_numeric
from hirelens.operators.constraints import find_orphan_keys
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.schemas import CANDIDATES, INTEGER, STORED_TABLES, Table

LOADED = "loaded"
MALFORMED = "malformed"

# The default column limit of Spark's CSV reader.
MAX_COLUMNS = 20_480


def split_records(records: DataFrame) -> DataFrame:
    """Add the `header` and `fields` arrays and a `malformed` flag. `fields` is null for malformed records."""
    parsed = with_columns_computed_once(
        records,
        header=parse_header_names("header_line"),
        fields=split_fields("record_line"),
    )
    fits_header = array_size("fields") <= array_size("header")
    return parsed.withColumn("fields", when(fits_header, col("fields"))).withColumn(
        MALFORMED, isnull("fields")
    )


def _filter_by_table(records: DataFrame, table: Table) -> DataFrame:
    return records.filter(col("table_name") == table.name)


def extra_columns(records: DataFrame, table: Table) -> list[str]:
    """Return the sorted column names that appear in the table's headers but not in its schema."""
    headers = _filter_by_table(records, table).select("header_line").distinct()
    header_names = collect_distinct_values(
        headers, explode(parse_header_names("header_line")), MAX_COLUMNS
    )
    if header_names is None:
        raise ValueError(
            f"the headers for {table.name} name more than {MAX_COLUMNS} columns"
        )
    return [name for name in header_names if name not in table.columns]


def parse_text_rows(
    records: DataFrame,
    table: Table,
    extra_names: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `keep` columns and `malformed`, followed by the table's columns and `extra_names` as strings."""
    used_names = {name.lower() for name in (*keep, MALFORMED)}
    names_by_alias = {}
    for name in (*table.columns, *extra_names):
        # Spark column names are case-insensitive, but header names may differ only by case.
        alias = name or "_"
        while alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        names_by_alias[alias] = name
    fields = (
        get_field_by_name(name).alias(alias) for alias, name in names_by_alias.items()
    )
    parsed = split_records(_filter_by_table(records, table)).select(
        *keep, MALFORMED, *fields
    )
    return parsed.withColumns(
        {alias: field_text(quoted_col(alias)) for alias in names_by_alias}
    )


def read_candidate_csv(records: DataFrame) -> DataFrame:
    """Parse candidate records into typed rows. Invalid numbers and all fields of a malformed record become null."""
    parsed = parse_text_rows(records, CANDIDATES, keep=["record_id"])
    return coerce_numeric(parsed, CANDIDATE_NUMERIC_COLUMNS).withColumn(
        "candidate_id", to_id("candidate_id")
    )


def parse_typed_rows(records: DataFrame, table: Table) -> DataFrame:
    """Parse the table's well-formed records into its declared schema, without checking constraints."""
    parsed = parse_text_rows(records, table).filter(~col(MALFORMED)).drop(MALFORMED)
    integer_columns = [
        field.name for field in table.schema if field.dataType == INTEGER
    ]
    return parsed.withColumns(
        {
            name: to_id(name) if name in table.id_columns else to_integer(name)
            for name in integer_columns
        }
    )


def parse_strict_rows(records: DataFrame, table: Table) -> DataFrame:
    """Parse the table's records into its declared schema. The records must have a `line_no` column.

    Missing columns are null, unknown columns are ignored, and non-numeric text in a numeric column becomes null.
    A malformed record fails the job with its file name and line number, since none of its fields can be trusted.
    """
    parsed = parse_text_rows(records, table, keep=["file_name", "line_no"])
    error_message = format_string(
        f"malformed record for {table.name} in %s, line %d", "file_name", "line_no"
    )
    integer_casts = {
        field.name: to_integer(field.name)
        for field in table.schema
        if field.dataType == INTEGER
    }
    return (
        parsed.filter(assert_true(~col(MALFORMED), error_message).isNull())
        .withColumns(integer_casts)
        .select(table.columns)
    )


def _case_by_table(get_value: Callable[[Table], object]) -> Column:
    """Return `get_value(table)` for each record's target table, or null if it is not a stored table."""
    return coalesce(
        *(
            when(col("table_name") == table.name, get_value(table))
            for table in STORED_TABLES
        )
    )


def csv_file_audit(records: DataFrame) -> DataFrame:
    """Report each file's total, malformed and short record counts, and its missing and extra columns."""
    per_file = split_records(records).groupBy("table_name", "file_name", "header_line")
    counts = per_file.agg(
        count("*").alias("n_records"),
        count_if(MALFORMED).alias("n_malformed"),
        count_if(array_size("fields") < array_size("header")).alias("n_short"),
    )
    expected = coalesce(_case_by_table(lambda table: lit(table.columns)), array())
    actual = parse_header_names("header_line")

    def format_difference(names: Column, excluded: Column) -> Column:
        return array_join(sort_array(array_except(names, excluded)), ",")

    return counts.withColumns(
        {
            "missing_columns": format_difference(expected, actual),
            "extra_columns": format_difference(actual, expected),
        }
    )


def extract_record_keys(records: DataFrame) -> DataFrame:
    """Extract each record's `key`, `parent_key` and `label`, with any row-level validation error as `verdict`."""
    raw_keys = with_columns_computed_once(
        split_records(records),
        key=get_field_by_name(_case_by_table(lambda table: table.key)),
        parent_key=get_field_by_name(_case_by_table(lambda table: table.parent_key)),
        label=get_field_by_name(_case_by_table(lambda table: table.label)),
    )
    parsed_keys = raw_keys.withColumns(
        {
            "key": to_id("key"),
            "parent_key": to_id("parent_key"),
            "label": field_text("label"),
        }
    )
    is_missing_required = (
        (_case_by_table(lambda table: bool(table.key)) & isnull("key"))
        | (_case_by_table(lambda table: bool(table.parent_key)) & isnull("parent_key"))
        | (_case_by_table(lambda table: bool(table.label)) & isnull("label"))
    )
    status = (
        when(
            ~col("table_name").isin(*(table.name for table in STORED_TABLES)),
            "unknown_table",
        )
        .when(col(MALFORMED), MALFORMED)
        .when(is_missing_required, "missing_required")
    )
    return parsed_keys.select(
        "record_id", "table_name", "key", "parent_key", "label", status.alias("verdict")
    )


def select_constraint_columns(record_keys: DataFrame, table: Table) -> DataFrame:
    """Select the table's well-formed records from `extract_record_keys` output, using the table's column names."""
    column_mapping = {
        "key": table.key,
        "parent_key": table.parent_key,
        "label": table.label,
    }
    well_formed = _filter_by_table(record_keys, table).filter(
        ~col("verdict").eqNullSafe(MALFORMED)
    )
    return well_formed.select(
        *(
            col(source).alias(target)
            for source, target in column_mapping.items()
            if target
        )
    )


def classify_records(record_keys: DataFrame) -> DataFrame:
    """Fill each null `verdict` from `extract_record_keys` with duplicate_key, orphan or loaded.

    All but the first record for each key are duplicates. Only duplicate keys and orphan parent keys are joined back
    to the records. The input is read several times.
    """
    is_eligible = isnull("verdict") & isnotnull("key")
    eligible = record_keys.filter(is_eligible)
    per_key = eligible.groupBy("table_name", "key").agg(
        F.min("record_id").alias("first_record"), count("*").alias("n_records")
    )
    duplicate_keys = per_key.filter(col("n_records") > 1).drop("n_records")
    parent_keys = _filter_by_table(eligible, CANDIDATES).select(
        col("key").alias("parent_key")
    )
    orphan_keys = find_orphan_keys(eligible, parent_keys, "parent_key")

    joined = salted_lookup_join(
        eligible, duplicate_keys, ["table_name", "key"], "record_id", "left"
    )
    hot_parents = HotGroups.find(eligible, ["parent_key"])
    joined = salted_lookup_join(
        joined, orphan_keys, ["parent_key"], "record_id", "left", hot_parents
    )
    is_duplicate = col("record_id") > col("first_record")
    status = when(is_duplicate, "duplicate_key").when(isnotnull("n_orphans"), "orphan")
    classified = union_all(
        joined.select("record_id", "table_name", status.alias("verdict")),
        record_keys.filter(~is_eligible).select("record_id", "table_name", "verdict"),
    )
    return classified.fillna(LOADED, "verdict")
