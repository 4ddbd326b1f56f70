"""Shared infrastructure for streaming jobs: file sources, checkpointing and tables written once per batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import StructType

from hirelens.schemas import Table
from hirelens.session import default_settings
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import create_scratch_dir
from hirelens.sources.store import Store
from hirelens.sources.versioned import VersionedTable

BatchWriter = Callable[[DataFrame, int], None]

# State grows with the data, so keep it on disk in RocksDB and upload only the changelog after each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limits for a stream.

    Without an `interval`, the stream processes the available files and stops; with one, such as "1 minute", it
    keeps polling. Each batch reads at most `max_files` files or, if that is unset, about `max_bytes`.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 32 << 30


AVAILABLE_NOW = Pace()

# Maximum number of batch keys to broadcast.
MAX_BROADCAST_KEYS = 4_000_000


def prune_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `stored`, without shuffling it, to rows that may match a materialized batch's integer keys.

    The key range is pushed down to the scan for file skipping. If the batch is too large to broadcast, only the
    range filter is applied.
    """
    min_key, max_key, n_keys = batch.agg(F.min(key), F.max(key), count(key)).first()
    in_range = stored.filter(col(key).between(min_key, max_key))
    return (
        in_range.join(broadcast(batch.select(key)), key, "left_semi")
        if n_keys <= MAX_BROADCAST_KEYS
        else in_range
    )


class StreamJob:
    """A streaming query from the landing folders `<inbox_dir>/<table>.parquet` to tables under `<out_dir>/<name>`.

    Rerunning with the same `out_dir` resumes from the checkpoint. Without an `out_dir`, the job starts from the
    beginning in a scratch folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        inbox_dir: str,
        out_dir: str | None,
        pace: Pace,
    ):
        self.spark = spark
        self._scratch = create_scratch_dir(spark, name)
        self.folder = f"{out_dir or self._scratch}/{name}"
        self._inbox = Store(spark, inbox_dir)
        self._pace = pace

    def source(self, table: Table) -> DataFrame:
        path = self._inbox.plain_path(table)
        if not FileSystemClient(self.spark).exists(path):
            raise FileNotFoundError(f"there is no landing folder at {path}")
        trigger = self._pace
        rate_limit = (
            {"maxFilesPerTrigger": trigger.max_files}
            if trigger.max_files
            else {"maxBytesPerTrigger": trigger.max_bytes}
        )
        # Use a glob pattern so the path can also refer to a single file.
        parent, name = path.rsplit("/", 1)
        return (
            self.spark.readStream.schema(table.schema)
            .options(**rate_limit)
            .parquet(f"{parent}/{{{name}}}")
        )

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition_by=by
        )

    def hold(self, df: DataFrame, name: str = "batch") -> DataFrame:
        """Materialize `df` for reuse within a batch, overwriting the previous batch's data under `name`.

        This ensures streaming state is updated exactly once and gives the join planner accurate size statistics.
        """
        folder = f"{self._scratch}/held/{name}"
        df.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def run(self, stream: DataFrame, write_batch: BatchWriter) -> None:
        """Run the stream, calling `write_batch(batch, batch_id)` with each batch's new or changed rows.

        After a restart, the last batch may be replayed with the same rows and id. To be idempotent, `write_batch`
        must write its tables under that id and read the versions that precede it.
        """
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_SETTINGS):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/_checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
