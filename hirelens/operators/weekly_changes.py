"""Incremental updates to the weekly report, using a ledger that records event changes as signed delta rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.types import IntegerType, StructType

from hirelens.frames import create_small_df, union_all
from hirelens.functions.labels import step_position
from hirelens.functions.times import format_week_label, week_number
from hirelens.operators.events import bucket_events_by_date
from hirelens.schemas import INTEGER, TEXT, schema_of
from hirelens.sources.versioned import DELETED
from hirelens.stages import STAGES, StageModel

LEDGER_SCHEMA = schema_of(
    week=IntegerType(), candidate_id=INTEGER, step=IntegerType(), n_events=INTEGER
)

_LEDGER_KEY = ("week", "candidate_id", "step")


def report_schema(stages: StageModel = STAGES) -> StructType:
    return schema_of(year_week=TEXT, **{step.name: INTEGER for step in stages.steps})


def _net_event_counts(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*_LEDGER_KEY)
        .agg(F.sum("n_events").alias("n_events"))
        .filter(col("n_events") != 0)
    )


def compute_ledger_deltas(
    before: DataFrame, after: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Compute the net change in event count from `before` to `after`, per week, candidate and step."""
    signed_events = union_all(
        bucket_events_by_date(before, stages).withColumn("n_events", lit(-1)),
        bucket_events_by_date(after, stages).withColumn("n_events", lit(1)),
    )
    key_columns = {
        "week": week_number("entered_date"),
        "step": step_position("stage_name", stages.steps),
    }
    return _net_event_counts(signed_events.withColumns(key_columns))


def report_from_ledger(ledger: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Build the weekly report from the ledger, omitting weeks with no remaining events."""
    counts = (
        count_if(col("step") == position).alias(step.name)
        for position, step in enumerate(stages.steps)
    )
    return (
        _net_event_counts(ledger)
        .groupBy(format_week_label("week").alias("year_week"))
        .agg(*counts)
    )


def compute_report_changes(
    ledger: DataFrame, weeks: Sequence[int | None], stages: StageModel = STAGES
) -> DataFrame:
    """Return changes to the stored report: an upsert for each of `weeks`, or a delete if the week is now empty."""
    in_weeks = col("week").isin([week for week in weeks if week is not None]) | (
        isnull("week") & (None in weeks)
    )
    upserts = report_from_ledger(ledger.filter(in_weeks), stages).withColumn(
        DELETED, lit(False)
    )
    weeks_df = create_small_df(
        ledger.sparkSession, [{"week": week} for week in weeks], schema_of(week=INTEGER)
    )
    changes = union_all(
        upserts,
        weeks_df.select(
            format_week_label("week").alias("year_week"), lit(True).alias(DELETED)
        ),
    )
    return changes.groupBy("year_week").agg(
        *(F.min(name).alias(name) for name in changes.columns[1:])
    )
