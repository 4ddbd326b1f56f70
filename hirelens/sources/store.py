"""A store is a directory of Parquet tables that every report reads from."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import (
    CANDIDATES,
    JOB_ROLES,
    MARKET_MAP,
    SCORECARDS,
    STAGE_EVENTS,
    STORED_TABLES,
    Table,
)
from hirelens.session import run_in_parallel
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import create_scratch_dir
from hirelens.sources.versioned import PUBLISHED_MARKER, VersionedTable


class Store:
    """Reads and writes the tables under `path`.

    Tables written by these jobs are stored in `<path>/<name>/`. Externally produced tables are read
    from `<path>/<name>.parquet`, a file or directory that is treated as read-only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def or_scratch(cls, spark: SparkSession, path: str | None) -> "Store":
        """Return the store at `path` or, for a dry run with no path, an empty store deleted on application exit."""
        return cls(spark, path or create_scratch_dir(spark, "store"))

    def plain_path(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def table(self, table: Table) -> VersionedTable:
        keys = [table.key] if table.key else []
        return VersionedTable(
            self.spark,
            f"{self.path}/{table.name}",
            table.schema,
            keys,
            self.plain_path(table),
        )

    def table_names(self) -> list[str]:
        """List the tables that these jobs have published to this store."""
        return sorted(
            {
                marker.split("/")[-3]
                for marker in FileSystemClient(self.spark).paths(
                    f"{self.path}/*/*/{PUBLISHED_MARKER}"
                )
            }
        )

    def read(self, table: Table) -> DataFrame:
        versioned_table = self.table(table)
        if not versioned_table.exists():
            raise FileNotFoundError(
                f"the store at {self.path} has no table {table.name}"
            )
        return versioned_table.read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with `df` and read it back."""
        versioned_table = self.table(Table(name, df.schema))
        versioned_table.replace(df)
        return versioned_table.read()

    def replace_together(
        self, table_dfs: Mapping[Table, DataFrame], origin: str | None = None
    ) -> None:
        """Stage new snapshots of several tables, then publish them in the given order once all are written."""
        staged_versions = run_in_parallel(
            self.spark,
            lambda table: self.table(table).stage(table_dfs[table]),
            list(table_dfs),
        )
        for table, version in zip(table_dfs, staged_versions):
            self.table(table).publish(version, origin)

    def read_all(self) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in STORED_TABLES}

    @property
    def roles(self) -> DataFrame:
        return self.read(JOB_ROLES)

    @property
    def candidates(self) -> DataFrame:
        return self.read(CANDIDATES)

    @property
    def events(self) -> DataFrame:
        return self.read(STAGE_EVENTS)

    @property
    def scorecards(self) -> DataFrame:
        return self.read(SCORECARDS)

    @property
    def market(self) -> DataFrame:
        return self.read(MARKET_MAP)
