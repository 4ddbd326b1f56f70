"""Raw input readers for the loading and cleaning jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.records import parse_strict_rows
from hirelens.schemas import CSV_RECORDS, Table
from hirelens.sources.deliveries import read_delivery
from hirelens.sources.store import Store


def read_csv_table(spark: SparkSession, csv_dir: str, table: Table) -> DataFrame:
    """Read one table from a CSV delivery with its declared schema, using the same strict parsing as a load."""
    return parse_strict_rows(read_delivery(spark, csv_dir, [table]), table)


def read_raw_records(
    spark: SparkSession, raw_dir: str, tables: Sequence[Table] | None = None
) -> DataFrame:
    """Read the `csv_records` table in `raw_dir` if it exists, falling back to the directory's CSV files."""
    records_table = Store(spark, raw_dir).table(CSV_RECORDS)
    return (
        records_table.read()
        if records_table.exists()
        else read_delivery(spark, raw_dir, tables)
    )
