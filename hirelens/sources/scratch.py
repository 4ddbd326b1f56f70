"""Materialize intermediate results on shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hirelens.session import default_settings, is_local
from hirelens.sources.files import FileSystemClient

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once a step is materialized, and small Arrow batches limit memory use per task.
LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_dir()


@functools.cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="hirelens-")


def _create_dir_with_cleanup(
    spark: SparkSession, purpose: str
) -> tuple[str, Callable[[], None]]:
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/hirelens-{purpose}-{uuid.uuid4().hex}"
    )
    fs = FileSystemClient(spark)
    fs.make_folder(path, temporary=True)
    return path, functools.partial(fs.remove_own_folder, path)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return _create_dir_with_cleanup(spark, purpose)[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating its lineage and giving the planner size statistics."""
    spark = df.sparkSession
    path, cleanup = _create_dir_with_cleanup(spark, "rows")
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    _intermediates.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if df in _cleanup_callbacks:
            _cleanup_callbacks.pop(df)()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Yield a list that tracks DataFrames materialized in the block, and release those still in it on exit."""
    tracked_dfs = []
    token = _intermediates.set(tracked_dfs)
    try:
        yield tracked_dfs
    finally:
        _intermediates.reset(token)
        release(*tracked_dfs)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and then release its intermediates."""

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_scope() as tracked_dfs, default_settings(
            df.sparkSession, LOW_FOOTPRINT_SETTINGS
        ):
            result_df = operator(df, *args, **kwargs)
            materialized_df = (
                result_df if result_df in tracked_dfs else materialize(result_df)
            )
            tracked_dfs.remove(materialized_df)
        _intermediates.get([]).append(materialized_df)
        return materialized_df

    return wrapper


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(df, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]
