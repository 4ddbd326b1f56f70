"""Hiring funnel metrics: the number of candidates who reach each step.

Reach ignores event order and timestamps. A single event counts as reaching its step even if earlier steps are
missing, so a conversion rate is a ratio of two independent counts and may exceed 1.

Events are first aggregated into one bitmask per candidate. Partial aggregation runs before the shuffle, so long
candidate histories cause no skew, and the masks replace a distinct count per step with simple sums.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    isnull,
    lit,
    sequence,
    shiftleft,
    zeroifnull,
)

from hirelens.functions.labels import (
    label_at,
    label_position,
    step_counts,
    step_flag,
    step_mask,
)
from hirelens.functions.numbers import rate
from hirelens.functions.text import normalize_string
from hirelens.functions.times import format_week_label, week_number
from hirelens.operators.cleaning import filter_blanks
from hirelens.operators.events import bucket_events_by_date, stage_filter
from hirelens.stages import STAGES, StageModel, Step

CUBE_DIMENSIONS = ("target_role", "source_channel", "location")


def stage_reach_masks(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return a `reach` bitmask for each candidate with events, with one bit per step in `stages.steps`."""
    return events.groupBy("candidate_id").agg(
        step_mask("stage_name", stages.steps).alias("reach")
    )


def stage_reach_flags(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return a 0/1 flag per step and exit for each candidate with events."""
    flags = (
        step_flag("reach", index).alias(f"reached_{step.name}")
        for index, step in enumerate(stages.steps)
    )
    return stage_reach_masks(events, stages).select("candidate_id", *flags)


def _counts_and_rates(funnel: Sequence[Step]) -> list[Column | str]:
    columns = [f"n_{funnel[0].name}"]
    for previous_step, step in pairwise(funnel):
        conversion = rate(f"n_{step.name}", f"n_{previous_step.name}")
        columns += [
            f"n_{step.name}",
            conversion.alias(f"{previous_step.name}_to_{step.name}"),
        ]
    return columns


def funnel_metrics(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return one row of step counts, conversion rates and exit counts. All are null if there are no events."""
    counts = stage_reach_masks(events, stages).agg(*step_counts("reach", stages.steps))
    return counts.select(
        *_counts_and_rates(stages.funnel), *(f"n_{step.name}" for step in stages.exits)
    )


def with_group_column(
    df: DataFrame, candidates: DataFrame, by: str = "target_role"
) -> DataFrame:
    """Join the raw `by` column onto per-candidate rows, dropping blank values and unmatched candidates."""
    return df.join(
        filter_blanks(candidates, by).select("candidate_id", by), "candidate_id"
    )


def with_conversion_rates(
    counts: DataFrame, by: str = "target_role", stages: StageModel = STAGES
) -> DataFrame:
    """Select each group's `n_` count per funnel step, followed by the conversion rate from the previous step."""
    return counts.select(by, *_counts_and_rates(stages.funnel))


def order_by_funnel_size(
    funnels: DataFrame, by: str = "target_role", stages: StageModel = STAGES
) -> DataFrame:
    return funnels.orderBy(desc(f"n_{stages.funnel[0].name}"), by)


def role_funnel_metrics(
    events: DataFrame,
    candidates: DataFrame,
    by: str = "target_role",
    stages: StageModel = STAGES,
) -> DataFrame:
    """Compute the funnel per target role or other candidate column, sorted by first-step count descending."""
    return funnel_metrics_from_masks(
        stage_reach_masks(events, stages), candidates, by, stages
    )


def funnel_metrics_from_masks(
    masks: DataFrame,
    candidates: DataFrame,
    by: str = "target_role",
    stages: StageModel = STAGES,
) -> DataFrame:
    """Compute `role_funnel_metrics` from the output of `stage_reach_masks`."""
    per_group = with_group_column(masks, candidates, by).groupBy(by)
    return order_by_funnel_size(
        with_conversion_rates(
            per_group.agg(*step_counts("reach", stages.funnel)), by, stages
        ),
        by,
        stages,
    )


def weekly_masks(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return one row per `week` number and candidate, with a `reach` bitmask of the steps entered that week."""
    week = week_number(col("entered_date")).alias("week")
    per_week = bucket_events_by_date(events, stages).groupBy(week, "candidate_id")
    return per_week.agg(step_mask("stage_name", stages.steps).alias("reach"))


def weekly_counts(masks: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    counts = masks.groupBy("week").agg(*step_counts("reach", stages.steps, prefix=""))
    return counts.select(
        format_week_label("week").alias("year_week"),
        *(step.name for step in stages.steps),
    )


def weekly_metrics(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Count distinct candidates entering each step per week. Unparseable entry times fall under a null week."""
    return weekly_counts(weekly_masks(events, stages), stages).orderBy("year_week")


def missing_prerequisites(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return one row per candidate and funnel step reached without the immediately preceding step."""
    step_names = [step.name for step in stages.funnel]
    gap_mask = col("reach").bitwiseAND(bitwise_not(shiftleft("reach", 1)))
    step_positions = explode(sequence(lit(1), lit(len(step_names) - 1)))
    candidate_steps = stage_reach_masks(events, stages).withColumn(
        "position", step_positions
    )
    return candidate_steps.filter(getbit(gap_mask, "position") == 1).select(
        "candidate_id",
        label_at("position", step_names).alias("step"),
        label_at(col("position") - 1, step_names).alias("missing_step"),
    )


def missing_prerequisite(
    events: DataFrame, stage: str = STAGES.hired, prerequisite: str = STAGES.offer
) -> DataFrame:
    """Return candidates with a `stage` event but no `prerequisite` event at any time."""
    per_candidate = stage_filter(events, [stage, prerequisite]).groupBy("candidate_id")
    flags = per_candidate.agg(bool_or(col("stage_name") == prerequisite).alias("met"))
    return flags.filter(~col("met")).select("candidate_id")


def funnel_cube(
    candidates: DataFrame,
    events: DataFrame,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Compute the funnel for every combination of dashboard filters. Null means all values; '' means missing."""
    profiles = candidates.select(
        "candidate_id", *(normalize_string(name).alias(name) for name in dimensions)
    )
    joined = profiles.join(stage_reach_masks(events, stages), "candidate_id", "left")
    counts = joined.groupBy(*dimensions).agg(
        count("*").alias("n_candidates"),
        *step_counts(zeroifnull("reach"), stages.funnel),
    )
    # Cube the pre-aggregated counts, since cube() replicates each input row for every grouping set.
    cube = counts.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in counts.columns[len(dimensions) :])
    )
    return cube.withColumn(
        "hire_rate", col(f"n_{stages.funnel[-1].name}") / col("n_candidates")
    )


def drop_off_by_channel(
    candidates: DataFrame, events: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Count application outcomes by source channel and furthest active stage reached."""
    # If a candidate has multiple outcomes, the first one listed takes precedence.
    outcomes = {
        "n_hired": stages.hired,
        "n_withdrawn": stages.withdrawn,
        "n_rejected": stages.rejected,
    }
    per_candidate = events.groupBy("candidate_id").agg(
        F.max(label_position("stage_name", stages.active)).alias("furthest"),
        F.min(label_position("stage_name", list(outcomes.values()))).alias("ending"),
    )
    channels = candidates.select(
        "candidate_id", normalize_string("source_channel").alias("source_channel")
    )
    return (
        channels.join(per_candidate, "candidate_id", "left")
        .groupBy(
            "source_channel",
            label_at("furthest", stages.active).alias("furthest_stage"),
        )
        .agg(
            count("*").alias("n_candidates"),
            *(
                count_if(col("ending") == index).alias(name)
                for index, name in enumerate(outcomes)
            ),
            count_if(isnull("ending")).alias("n_undecided"),
        )
    )
