"""Spark session setup for the CLI, plus general session helpers. Library code uses the caller's session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long pipelines generate more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 32

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "hirelens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and cluster shuffle partitions are left to `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Run independent actions concurrently, so that a small job or a slow file does not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_with_ordered_commit(
    spark: SparkSession, action: Callable, items: Sequence
) -> list:
    """Run `action(item, wait_for_previous)` concurrently for all items, letting the actions commit in order.

    `wait_for_previous()` blocks until the previous action finishes and re-raises its exception if it failed.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = []
        for item in items:
            wait_for_previous = futures[-1].result if futures else lambda: None
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(action), item, wait_for_previous
                )
            )
        return [future.result() for future in futures]
