"""Split a delivery of CSV files into records in parallel, using the same parsing rule regardless of file size.

Lines end with LF or CRLF, and the first line of each file is its header. A record is the shortest sequence of lines in
which every field either has no quotes or is fully quoted (RFC 4180). If no such sequence exists, the first line becomes
a malformed record and parsing resumes on the next. A stray quote thus corrupts only one record, and no line is lost.

Only a line with an odd number of quotes can start or end a multiline record. An opening line is paired with the next
line that cannot lie inside a quoted field. These few lines are matched by line number; the others are left in place.
"""

import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    endswith,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    parse_url,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
)

from hirelens.frames import union_all, with_columns_computed_once
from hirelens.functions import csv_fields
from hirelens.scale.timeline import (
    Timeline,
    max_before,
    next_row,
    previous_row,
    running_sum,
)
from hirelens.schemas import STORED_TABLES, Table
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import materialize, materialize_with_metrics

_EXTENSIONS = ".{csv,csv.gz}"
_FILE_COLUMNS = ("table_name", "file_name", "header_line")


def _glob_patterns(
    fs: FileSystemClient, delivery_dir: str, table: Table | None
) -> list[str]:
    """Return the matching globs for one table, or all if None: `<name>.csv`, `<name>_<part>.csv` or `<name>/*.csv`."""
    names = table.names if table else ["[^._]*"]
    stems = [
        stem
        for name in names
        for stem in (name, f"{name}/[^._]*", *([f"{name}_*"] if table else []))
    ]
    patterns = [
        pattern
        for stem in stems
        if fs.any_match(pattern := f"{delivery_dir}/{stem}{_EXTENSIONS}")
    ]
    if not patterns:
        raise FileNotFoundError(
            f"the delivery at {delivery_dir} has no CSV file for {table.name if table else 'any table'}"
        )
    return patterns


def delivery_fingerprint(spark: SparkSession, delivery_dir: str) -> str:
    """Return a hash of file metadata that changes whenever a delivered file is added, removed or rewritten."""
    patterns = [
        pattern
        for table in STORED_TABLES
        for pattern in _glob_patterns(FileSystemClient(spark), delivery_dir, table)
    ]
    files_df = spark.read.format("binaryFile").load(patterns)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def read_delivery(
    spark: SparkSession, delivery_dir: str, tables: Sequence[Table] | None = None
) -> DataFrame:
    """Read a delivery into the `csv_records` schema, plus each record's starting `line_no` and `n_lines`.

    Record IDs increase by table, file name and line. Empty lines between records are skipped. If `tables` is given,
    only their files are read, and each table must have files whose headers contain distinct column names. Otherwise
    all files are read.
    """
    fs = FileSystemClient(spark)
    patterns = {
        table and table.name: _glob_patterns(fs, delivery_dir, table)
        for table in tables or [None]
    }
    if tables and (empty_file := fs.first_empty([*chain(*patterns.values())])):
        raise ValueError(f"{empty_file} needs a header of distinct column names")
    lines_df = _with_quote_flags(
        union_all(
            *(_read_lines(spark, globs, name or "") for name, globs in patterns.items())
        )
    )
    # Each block is read in order by one task, so positions are consecutive within a block.
    lines_df = lines_df.withColumn("position", monotonically_increasing_id())
    lines_df, line_metrics = materialize_with_metrics(
        lines_df, n_opening=count_if("opens")
    )
    invalid_header_file = when(~csv_fields.is_valid_header("header_line"), col("file"))
    blocks_df, header_metrics = materialize_with_metrics(
        _block_metadata(lines_df, fs.qualified(delivery_dir)),
        file=F.min(invalid_header_file),
    )
    if tables and header_metrics["file"]:
        raise ValueError(
            f"{header_metrics['file']} needs a header of distinct column names"
        )

    indexed_df = lines_df.join(blocks_df, ["file", "block"]).withColumn(
        "record_id", col("position") + col("to_record_id")
    )
    if tables:
        # `read_for` has the same value but is stored with the lines, so table filters can be pushed down to the scan.
        indexed_df = indexed_df.withColumn("table_name", col("read_for"))
    body_df = indexed_df.withColumn(
        "line_no", col("record_id") - col("ids_before_file")
    ).filter(col("line_no") > 1)
    records_df = (
        _merge_multiline_records(body_df)
        if line_metrics["n_opening"]
        else body_df.withColumn("n_lines", lit(1).cast("long"))
    )
    records_df = records_df.filter(~col("text").isin("", "\r")).withColumn(
        "record_line", _strip_trailing_cr("text")
    )
    return records_df.select(
        "record_id", *_FILE_COLUMNS, "record_line", "line_no", "n_lines"
    )


def _strip_trailing_cr(column: str) -> Column:
    return when(
        endswith(column, lit("\r")), left(column, length(column) - 1)
    ).otherwise(col(column))


def _read_lines(spark: SparkSession, patterns: list[str], table_name: str) -> DataFrame:
    """Read one row per line, with its file path and the start offset of its input split (`block`)."""
    return spark.read.text(patterns, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("text"),
        lit(table_name).alias("read_for"),
    )


def _with_quote_flags(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line can open, close or interrupt a multiline record, based on its quotes."""
    text, is_odd = col("text"), col("is_odd")
    lines_df = with_columns_computed_once(
        lines_df,
        is_odd=(octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1,
    )
    return lines_df.withColumns(
        {
            "opens": is_odd & text.rlike(csv_fields.MULTILINE_START),
            "closes": is_odd & text.rlike(csv_fields.MULTILINE_END),
            "interrupts": is_odd
            | (text.contains('"') & ~text.rlike(csv_fields.MULTILINE_MIDDLE)),
        }
    ).drop("is_odd")


def _table_name_from_path(path_parts: Column) -> Column:
    """Infer a file's target table from its path segments, relative to the delivery directory."""
    in_subdir = size(path_parts) > 1
    name = when(in_subdir, path_parts[0]).otherwise(
        regexp_replace(path_parts[0], r"\.csv(\.gz)?\z", "")
    )
    table_matches = []
    for table in STORED_TABLES:
        is_part_file = ~in_subdir & name.rlike(
            rf"\A({'|'.join(map(re.escape, table.names))})_"
        )
        table_matches.append(when(name.isin(table.names) | is_part_file, table.name))
    return coalesce(*table_matches, name)


def _block_metadata(lines_df: DataFrame, delivery_uri: str) -> DataFrame:
    """Return one row per input split, with its table name, file name, header and line numbering offsets."""
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.min("position").alias("position"), count("*").alias("n_in_block")
    )
    blocks_df = materialize(blocks_df)
    headers_df = lines_df.filter("block = 0").join(
        blocks_df.filter("block = 0").select("position"), "position", "left_semi"
    )
    blocks_df = blocks_df.join(
        headers_df.select("file", _strip_trailing_cr("text").alias("header_line")),
        "file",
    )
    # Spark reports paths as URIs, where "+" is literal. Escape it so that it is not decoded as a space.
    path = url_decode(replace(parse_url("file", lit("PATH")), lit("+"), lit("%2B")))
    root = re.sub(r"\A[^:]+:(//[^/]*)?", "", delivery_uri).rstrip("/")
    path_parts = split(substr(path, lit(len(root) + 2)), "/")
    blocks_df = blocks_df.withColumns(
        {
            "table_name": _table_name_from_path(path_parts),
            "file_name": element_at(path_parts, -1),
        }
    )
    line_offset = F.sum("n_in_block").over(
        Window.orderBy("table_name", "file_name", "file", "block")
    ) - col("n_in_block")
    return blocks_df.withColumn("before", line_offset).select(
        "file",
        "block",
        *_FILE_COLUMNS,
        (col("before") + 1 - col("position")).alias("to_record_id"),
        F.min("before").over(Window.partitionBy("file")).alias("ids_before_file"),
    )


def _multiline_record_bounds(lines_df: DataFrame) -> DataFrame:
    """Return the IDs of the first line (`record_id`) and last line (`last`) of each multiline record."""
    file_timeline = Timeline.in_slices(["ids_before_file"], ["record_id"], col("block"))
    boundaries_df = lines_df.filter("interrupts").select(
        "ids_before_file", "block", "record_id", "opens", "closes"
    )
    paired_df = file_timeline.annotate(
        boundaries_df,
        before=previous_row("opens"),
        after=next_row("record_id", "closes"),
    )
    spans_df = paired_df.filter("opens AND after.closes").select(
        "ids_before_file",
        "block",
        "record_id",
        col("after.record_id").alias("last"),
        (col("closes") & col("before.opens").eqNullSafe(True)).alias("overlaps"),
    )
    spans_df, metrics = materialize_with_metrics(
        spans_df, n_overlapping=count_if("overlaps")
    )
    if not metrics["n_overlapping"]:
        return spans_df
    # A line can both close one span and open the next. In a chain of overlapping spans, every other one is a record.
    spans_df = materialize(file_timeline.annotate(spans_df, run_no=running_sum(lit(1))))
    spans_df = file_timeline.annotate(
        spans_df, chain_start=max_before(when(~col("overlaps"), col("run_no")))
    )
    return spans_df.filter(
        ~col("overlaps") | ((col("run_no") - col("chain_start")) % 2 == 0)
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return one row per record, concatenating multiline records under their first line's ID and line number."""
    spans_df = _multiline_record_bounds(lines_df).withColumnRenamed(
        "record_id", "first"
    )
    boundary_ids_df = spans_df.select(
        "first", explode(array("first", "last")).alias("record_id")
    )
    interior_id = explode(sequence(col("first") + 1, col("last") - 1)).alias(
        "record_id"
    )
    # Interior lines of multiline records are rare, so Spark can usually broadcast their IDs in the joins below.
    interior_ids_df = materialize(
        spans_df.filter("last > first + 1").select("first", interior_id)
    )
    possible_boundaries_df = lines_df.filter("opens OR closes")
    other_lines_df = lines_df.filter("NOT opens AND NOT closes")
    parts_df = union_all(
        possible_boundaries_df.join(boundary_ids_df, "record_id", "left"),
        other_lines_df.join(interior_ids_df, "record_id"),
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    merged_df = parts_df.groupBy(
        coalesce("first", "record_id").alias("record_id"), *_FILE_COLUMNS
    ).agg(
        array_join(sorted_lines["text"], "\n").alias("text"),
        F.min("line_no").alias("line_no"),
        count("*").alias("n_lines"),
    )
    single_line_df = other_lines_df.join(
        interior_ids_df, "record_id", "left_anti"
    ).select("record_id", *_FILE_COLUMNS, "text", "line_no")
    return union_all(
        single_line_df.withColumn("n_lines", lit(1)), materialize(merged_df)
    )
