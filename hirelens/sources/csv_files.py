"""Publish CSV output with headers, without exposing partial writes to readers."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from hirelens.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# Subdirectory that holds superseded dataset versions until a retention job deletes them.
REPLACED = "_replaced"

# Follow RFC 4180. By default Spark escapes quotes with a backslash, trims whitespace on write and splits
# records at line breaks inside quotes.
_COMMON_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_COMMON_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}
# Without a `nullValue` sentinel, Spark also reads quoted empty strings as null.
READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\ufffe",
}

_ROW_ORDER = "_place"


def publish_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    before_commit: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Write `df` to staging, replace `<output_dir>/<name>` with it, and return a DataFrame that reads the output.

    A name ending in `.csv` produces a single file written by one task, so use it only for small reports. Any other
    name produces a directory of part files that preserve row order when sorted by name. Nulls are written as empty
    fields and empty strings as quoted empty fields. `before_commit` runs between the write and the rename, and can
    raise to abort the commit.
    """
    fs = FileSystemClient(df.sparkSession)
    run_id = uuid.uuid4().hex
    staging_dir = f"{output_dir}/_staging-{run_id}"
    target = f"{output_dir}/{name}"
    fs.make_folder(staging_dir, temporary=True)
    try:
        is_single_file = name.endswith(".csv")
        (_to_single_partition(df) if is_single_file else df).write.options(
            **_WRITE_OPTIONS
        ).csv(f"{staging_dir}/rows")
        before_commit()
        if not is_single_file and fs.exists(target):
            fs.move(target, f"{output_dir}/{REPLACED}/{name}-{run_id}")
        fs.move(
            (
                fs.paths(f"{staging_dir}/rows/*.csv")[0]
                if is_single_file
                else f"{staging_dir}/rows"
            ),
            target,
        )
    finally:
        fs.remove_own_folder(staging_dir)
    log.info("wrote %s", target)
    return df.sparkSession.read.schema(df.schema).options(**READ_OPTIONS).csv(target)


def _to_single_partition(df: DataFrame) -> DataFrame:
    indexed_df = df.withColumn(_ROW_ORDER, monotonically_increasing_id())
    return indexed_df.repartition(1).sortWithinPartitions(_ROW_ORDER).drop(_ROW_ORDER)
