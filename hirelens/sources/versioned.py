"""Crash-safe, merge-on-read Parquet tables that can be overwritten or updated while being read.

Overwriting a Parquet directory deletes it first, so a job that fails midway loses the table. Here each write
goes to a new directory and is committed only once its marker file exists:

    candidates/00000003-full-0005d1f0c7e/       full snapshot
    candidates/00000008-since5-000b20a9e41/     compacted upserts and deletes from versions 5 to 8
    candidates/00000009-changes-00077c01d3a/    upserts and deletes from version 9

A small change therefore needs only a small write, regardless of table size. Each table supports one writer at a time.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructType

from hirelens.frames import create_empty_df, union_all
from hirelens.schemas import schema_of
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import materialize, release

log = logging.getLogger(__name__)

DELETED = "_deleted"
PUBLISHED_MARKER = "_PUBLISHED"

# Every COMPACTION_INTERVAL versions, rewrite the snapshot if the change sets have reached COMPACTION_SHARE of its size.
COMPACTION_INTERVAL = 16
COMPACTION_SHARE = 0.25
# Every 4th change set compacts the previous 3, every 16th the previous 15, and so on, so reads merge only a few.
COMPACTION_BASE = 4

_VERSION = "_version"
_FULL = "full"
_CHANGES = "changes"
_SINCE = "since"


def new_origin_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True, order=True)
class Version:
    number: int
    attempt: str
    kind: str
    path: str

    @property
    def first(self) -> int:
        """The earliest version number whose changes are included in this version."""
        return (
            int(self.kind.removeprefix(_SINCE))
            if self.kind.startswith(_SINCE)
            else self.number
        )


class VersionedTable:
    """A versioned table under `path`. `initial` is an optional plain Parquet path used until a snapshot exists.

    Writes default to the next version number. Streaming jobs pass their batch ID instead, which makes replays
    idempotent because only the last write of each number is read. `partition_by` enables partition pruning on
    that column, which must be one of the keys if the table has any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        initial: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._initial = initial
        self._partition_by = partition_by
        self._files = FileSystemClient(spark)

    def exists(self) -> bool:
        return any(self._published())

    def origin(self) -> str | None:
        """Return the ID of the load the data originates from. Writes inherit it unless published with another."""
        latest = next(self._published(), None)
        if latest and latest.path == self._initial:
            return self._files.stamp(latest.path)
        return latest and self._files.read_text(f"{latest.path}/{PUBLISHED_MARKER}")

    def next_number(self) -> int:
        return next((version.number + 1 for version in self._published()), 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`. The result is empty if no version exists."""
        versions = self._in_force(before)
        if not versions:
            return create_empty_df(self.spark, self.schema)
        snapshot_df = self.scan(versions[0])
        return (
            self._overlay(snapshot_df, self._changes_of(versions[1:]))
            if versions[1:]
            else snapshot_df
        )

    def scan(self, version: Version) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(version.path)
        return df.select(self.schema.fieldNames()) if self._partition_by else df

    def stage(self, df: DataFrame, version_number: int | None = None) -> Version:
        """Write a full snapshot that is invisible to readers until it is published."""
        version_number = (
            self.next_number() if version_number is None else version_number
        )
        return self._write(df.select(self.schema.fieldNames()), version_number, _FULL)

    def publish(self, version: Version, origin: str | None = None) -> None:
        self._files.create(
            f"{version.path}/{PUBLISHED_MARKER}",
            origin or self.origin() or new_origin_id(),
        )
        log.info("published %s", version.path)

    def discard(self, version: Version) -> None:
        """Delete an unpublished version staged by this instance."""
        self._files.remove_own_folder(version.path)

    def replace(
        self,
        df: DataFrame,
        version_number: int | None = None,
        origin: str | None = None,
    ) -> None:
        self.publish(self.stage(df, version_number), origin)

    def merge(self, changes_df: DataFrame, version_number: int | None = None) -> None:
        """Upsert rows, or delete them where `DELETED` is true. `changes_df` must have at most one row per key.

        The changes are evaluated exactly once. A table without keys is append-only.
        """
        version_number = (
            self.next_number() if version_number is None else version_number
        )
        is_deleted = col(DELETED) if DELETED in changes_df.columns else lit(False)
        changes_df = changes_df.select(
            *self.schema.fieldNames(), is_deleted.alias(DELETED)
        )
        active_versions = self._in_force(before=version_number)
        if not active_versions:
            self.replace(changes_df.filter(~col(DELETED)), version_number)
        elif version_number % COMPACTION_INTERVAL == 0 and self._has_outgrown(
            active_versions
        ):
            changes_df = materialize(changes_df)
            self.replace(
                self._overlay(self.read(before=version_number), changes_df),
                version_number,
            )
            release(changes_df)
        else:
            span = 1
            while version_number and version_number % (span * COMPACTION_BASE) == 0:
                span *= COMPACTION_BASE
            to_compact = [
                version
                for version in active_versions[1:]
                if version.number > version_number - span
            ]
            changes_df = self._changes_of(
                to_compact,
                changes_df.withColumn(_VERSION, lit(version_number).cast("long")),
            )
            self.publish(
                self._write(
                    changes_df,
                    version_number,
                    f"{_SINCE}{to_compact[0].first}" if to_compact else _CHANGES,
                )
            )

    def obsolete_folders(self) -> list[str]:
        """List directories a retention job can delete: those not needed to read the table or replay its last write."""
        latest_number = self.next_number() - 1
        required_versions = self._in_force(before=latest_number)
        return [
            version.path
            for version in self._attempts()
            if version.number < latest_number and version not in required_versions
        ]

    def superseded_paths(self) -> list[str]:
        """List all paths that contain table data but are no longer read, including the `initial` data."""
        active_paths = {version.path for version in self._in_force(before=None)}
        initial_paths = (
            [self._initial]
            if self._initial and self._files.exists(self._initial)
            else []
        )
        return [
            path
            for path in (
                *initial_paths,
                *(version.path for version in self._attempts()),
            )
            if path not in active_paths
        ]

    def _attempts(self) -> list[Version]:
        """List all write attempts, published or not, oldest first."""
        parsed_paths = (
            (path, *path.rsplit("/", 1)[1].split("-"))
            for path in self._files.paths(f"{self.path}/[0-9]*-*-*")
        )
        return sorted(
            Version(int(number), attempt, kind, path)
            for path, number, kind, attempt in parsed_paths
        )

    def _published(self, before: int | None = None) -> Iterator[Version]:
        """Yield published versions not covered by a later write, newest first. Markers are checked lazily."""
        for version in reversed(self._attempts()):
            if (before is None or version.number < before) and self._files.exists(
                f"{version.path}/{PUBLISHED_MARKER}"
            ):
                before = version.first
                yield version
        if self._initial and self._files.exists(self._initial):
            yield Version(-1, "", _FULL, self._initial)

    def _in_force(self, before: int | None) -> list[Version]:
        """Return the active versions: the latest snapshot and its subsequent change sets, oldest first."""
        versions = []
        for version in self._published(before):
            versions.insert(0, version)
            if version.kind == _FULL:
                break
        return versions

    def _has_outgrown(self, active_versions: list[Version]) -> bool:
        snapshot_bytes, *change_bytes = (
            self._files.total_size(version.path) for version in active_versions
        )
        return sum(change_bytes) >= COMPACTION_SHARE * snapshot_bytes

    def _write(self, df: DataFrame, version_number: int, kind: str) -> Version:
        attempt_id = f"{sum(version.number == version_number for version in self._attempts()):03d}{uuid.uuid4().hex[:8]}"
        version = Version(
            version_number,
            attempt_id,
            kind,
            f"{self.path}/{version_number:08d}-{kind}-{attempt_id}",
        )
        self._files.make_folder(version.path)
        df = df.hint("rebalance", self._partition_by) if self._partition_by else df
        df.write.parquet(version.path, "append", self._partition_by)
        return version

    def _changes_of(
        self, versions: Sequence[Version], *pending_dfs: DataFrame
    ) -> DataFrame:
        """Return the latest change for each key across the stored change sets and `pending_dfs`."""
        schema = StructType(
            self.schema.fields
            + schema_of(**{DELETED: BooleanType(), _VERSION: LongType()}).fields
        )
        change_sets = [
            *(
                self.spark.read.schema(schema).parquet(version.path)
                for version in versions
            ),
            *pending_dfs,
        ]
        changes_df = union_all(*change_sets)
        if len(change_sets) == 1 or not self.keys:
            return changes_df
        values = struct(*(name for name in changes_df.columns if name not in self.keys))
        latest_df = changes_df.groupBy(self.keys).agg(
            max_by(values, _VERSION).alias("last")
        )
        return latest_df.select(*self.keys, "last.*")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.keys:
            changed_keys_df = changes_df.select(
                *(col(key).alias(f"changed_{key}") for key in self.keys)
            )
            join_condition = [
                col(key).eqNullSafe(col(f"changed_{key}")) for key in self.keys
            ]
            base_df = base_df.join(changed_keys_df, join_condition, "left_anti")
        return base_df.unionByName(
            changes_df.filter(~col(DELETED)).select(self.schema.fieldNames())
        )
