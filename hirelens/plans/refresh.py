"""Resumable end-to-end pipeline: CSV delivery to stored tables to dashboard datasets."""

from collections.abc import Iterator
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from hirelens.frames import create_small_df
from hirelens.plans.exports import DASHBOARD_REPORTS, Dashboard, export
from hirelens.plans.loading import StagedLoad
from hirelens.schemas import INTEGER, STORED_TABLES, TEXT, schema_of
from hirelens.sources.deliveries import delivery_fingerprint
from hirelens.sources.journal import Journal
from hirelens.sources.store import Store

_PROGRESS_SCHEMA = schema_of(
    output_name=TEXT, step_no=IntegerType(), n_rows=INTEGER, run_no=IntegerType()
)


def end_to_end_refresh(
    spark: SparkSession,
    csv_dir: str,
    store_dir: str,
    out_dir: str,
    max_steps: int | None = None,
) -> DataFrame:
    """Load a CSV delivery and export the six reports, resuming where an earlier run on that delivery stopped.

    Each step is journaled once its output is complete. Changing any input file restarts the pipeline from the
    first step. `max_steps` limits the steps in this run. Returns the completed steps with their run numbers, or
    no rows if the load is rejected.
    """
    journal = Journal(spark, f"{out_dir}/_journal")
    flow_id = f"{delivery_fingerprint(spark, csv_dir)} into {store_dir}"
    completed_steps = list(
        takewhile(lambda entry: entry["flow"] == flow_id, reversed(journal.entries()))
    )[::-1]
    run_no = completed_steps[-1]["run_no"] + 1 if completed_steps else 1
    for name, n_rows in islice(
        _run_remaining_steps(len(completed_steps), spark, csv_dir, store_dir, out_dir),
        max_steps,
    ):
        entry = {
            "flow": flow_id,
            "output_name": name,
            "step_no": len(completed_steps) + 1,
            "n_rows": n_rows,
            "run_no": run_no,
        }
        journal.record(**entry)
        completed_steps.append(entry)
    return create_small_df(spark, completed_steps, _PROGRESS_SCHEMA)


def _run_remaining_steps(
    n_done: int, spark: SparkSession, csv_dir: str, store_dir: str, out_dir: str
) -> Iterator[tuple[str, int]]:
    """Run the remaining steps in order, yielding each output's name and the row count of the written data."""
    store = Store(spark, store_dir)
    if pending_tables := STORED_TABLES[n_done:]:
        load = StagedLoad(store, csv_dir, pending_tables)
        if not load.is_sound:
            load.settle()
            return
        for table in pending_tables:
            load.publish(table)
            yield table.name, store.read(table).count()
    dashboard = Dashboard(store)
    for name in list(DASHBOARD_REPORTS)[max(0, n_done - len(STORED_TABLES)) :]:
        yield name, export(dashboard.report(name), name, out_dir).count()
