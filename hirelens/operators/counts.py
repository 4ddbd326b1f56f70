"""Basic counts for profiling newly loaded tables. Values are grouped without normalization."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from hirelens.frames import build_long_report
from hirelens.operators.events import stage_filter
from hirelens.stages import STAGES, StageModel


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count `n` of each table."""
    sources = [(df, {name: count("*")}) for name, df in tables.items()]
    return build_long_report(sources, list(tables), "table_name", "n")


def _count_by_value(df: DataFrame, column: str, count_column: str) -> DataFrame:
    return (
        df.groupBy(column)
        .agg(count("*").alias(count_column))
        .orderBy(desc(count_column), column)
    )


def events_by_stage(events: DataFrame) -> DataFrame:
    """Count events per stage label, including invalid labels, in descending order."""
    return _count_by_value(events, "stage_name", "n_events")


def candidates_by_role(candidates: DataFrame) -> DataFrame:
    """Count applications per target role, including null, in descending order."""
    return _count_by_value(candidates, "target_role", "n_candidates")


def hires_by_role(
    events: DataFrame, candidates: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Count hire events (not distinct candidates) per target role, in descending order."""
    hires = stage_filter(events, [stages.hired]).groupBy("candidate_id").count()
    per_role = hires.join(candidates, "candidate_id").groupBy("target_role")
    return per_role.agg(F.sum("count").alias("hired_count")).orderBy(
        desc("hired_count"), "target_role"
    )
