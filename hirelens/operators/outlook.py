"""Forecast hires from the candidates currently in active stages.

Each role's observed stage transitions form an absorbing Markov chain. Its states are the active stages, followed by
"hired" and "lost". The transition matrix is small, so it is solved exactly within a single row per role.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from hirelens.functions.labels import label_at
from hirelens.functions.text import normalize_string
from hirelens.operators.events import find_hot_candidates
from hirelens.operators.journeys import visits_with_previous
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.stages import STAGES, StageModel


def expected_hires(
    events: DataFrame, candidates: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Return the hire probability and the expected hires from waiting candidates, per role and active stage."""
    hired_state = n_active = len(stages.active)
    active_states, all_states = (
        sequence(lit(0), lit(count - 1)) for count in (n_active, n_active + 2)
    )

    def get_weight(origin: Column, target: Column) -> Column:
        return _count_transitions(
            lambda transition: (transition["origin"] == origin)
            & (transition["target"] == target)
        ).cast("double")

    weights = transform(
        active_states,
        lambda origin: transform(all_states, lambda target: get_weight(origin, target)),
    )
    absorption_probs = _transition_counts_by_role(
        events, candidates, stages
    ).withColumn("ends", aggregate(active_states, weights, _eliminate_state))

    stage = col("stage")
    per_stage = absorption_probs.withColumn("stage", explode(active_states)).select(
        "target_role",
        label_at(stage, stages.active).alias("stage_name"),
        col("ends")[stage][hired_state].alias("hire_chance"),
        _count_transitions(lambda transition: transition["target"] == stage).alias(
            "n_arrived"
        ),
        _count_transitions(lambda transition: transition["origin"] == stage).alias(
            "n_left"
        ),
    )
    n_waiting = col("n_arrived") - col("n_left")
    return per_stage.filter(col("n_arrived") > 0).select(
        "target_role",
        "stage_name",
        "hire_chance",
        n_waiting.alias("n_waiting"),
        (n_waiting * col("hire_chance")).alias("expected_hires"),
    )


def _transition_counts_by_role(
    events: DataFrame, candidates: DataFrame, stages: StageModel
) -> DataFrame:
    """Return each role's `flows` array, with a `count` per `origin` and `target`. First visits have a null origin."""
    hot_candidates = find_hot_candidates(events)
    roles = candidates.select(
        "candidate_id", normalize_string("target_role").alias("target_role")
    )
    visits = salted_lookup_join(
        visits_with_previous(events, hot_candidates, stages),
        roles,
        ["candidate_id"],
        "event_id",
        hot=hot_candidates,
    )
    stage = col("stage")
    hired_state = len(stages.active)
    lost_state = len(stages.active) + 1
    state = (
        when(stage < hired_state, stage)
        .when(stage == stages.valid.index(stages.hired), hired_state)
        .otherwise(lost_state)
    )
    counts = visits.groupBy(
        "target_role", col("before.stage").alias("origin"), state.alias("target")
    ).count()
    return counts.groupBy("target_role").agg(
        collect_list(struct("origin", "target", "count")).alias("flows")
    )


def _count_transitions(predicate: Callable[[Column], Column]) -> Column:
    return aggregate(
        F.filter("flows", predicate)["count"],
        lit(0).cast("long"),
        lambda acc, count: acc + count,
    )


def _eliminate_state(weights: Column, state: Column) -> Column:
    """Redistribute transitions into `state` across its successors, and normalize each row to sum to 1.

    If the state has no transitions to other states, its weight goes to "lost", the last column. Once all active
    states are eliminated, each row holds the absorption probabilities for "hired" and "lost".
    """

    def zero_out_state(row: Column) -> Column:
        return transform(
            row, lambda weight, target: when(target != state, weight).otherwise(0.0)
        )

    def normalize_row(row: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            lost_row = transform(
                row, lambda _, target: (target == size(row) - 1).cast("double")
            )
            return when(
                total > 0, transform(row, lambda weight: weight / total)
            ).otherwise(lost_row)

        return aggregate(
            row, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
        )

    outgoing_probs = normalize_row(zero_out_state(weights[state]))
    redistributed = transform(
        weights,
        lambda row: zip_with(
            zero_out_state(row),
            outgoing_probs,
            lambda weight, prob: weight + row[state] * prob,
        ),
    )
    return transform(redistributed, normalize_row)
