"""Candidate event sequence analysis: stage transitions, paths, ordered funnels and history anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from hirelens.frames import union_all, explode_by_conditions, with_epoch_seconds
from hirelens.functions.labels import (
    label_at,
    label_position,
    step_flag,
    step_mask,
    step_position,
)
from hirelens.functions.numbers import mean_days
from hirelens.operators.events import find_hot_candidates, entries
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.scale.timeline import Timeline, max_before, next_row, previous_row
from hirelens.sources.scratch import materialize
from hirelens.stages import STAGES, StageModel

_CANDIDATE_KEY = ["candidate_id"]
_ORDER_COLUMNS = ["entered", "event_id"]

# The ordered funnel groups events into time buckets of about three days. The bucket width bounds the distinct
# timestamps per bucket, and the date range bounds the buckets per candidate, regardless of event count.
_SPAN_BITS = 18


def _valid_visits(events: DataFrame, stages: StageModel) -> DataFrame:
    """Return events with a valid label and a parseable entry time. `stage` is the label's index in `stages.valid`."""
    stage = label_position("stage_name", stages.valid).alias("stage")
    return entries(events, stages.valid).select(
        "candidate_id", "entered", "event_id", stage
    )


def visits_with_previous(
    events: DataFrame, hot_candidates: HotGroups, stages: StageModel = STAGES
) -> DataFrame:
    """Return each valid, dated event's `stage` and `entered` time, with the candidate's previous values in `before`."""
    visits = _valid_visits(events, stages)
    return Timeline.of(visits, _CANDIDATE_KEY, _ORDER_COLUMNS, hot_candidates).annotate(
        visits, before=previous_row("stage", "entered")
    )


def stage_transitions(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return the count, share and mean duration in days of each direct stage-to-stage transition."""
    transitions = visits_with_previous(
        events, find_hot_candidates(events), stages
    ).filter(isnotnull("before"))
    transition_stats = transitions.groupBy(
        col("before.stage").alias("origin"), "stage"
    ).agg(
        count("*").alias("n_moves"),
        mean_days(col("entered") - col("before.entered")).alias("avg_days"),
    )
    return transition_stats.select(
        label_at("origin", stages.valid).alias("from_stage"),
        label_at("stage", stages.valid).alias("to_stage"),
        "n_moves",
        (col("n_moves") / F.sum("n_moves").over(Window.partitionBy("origin"))).alias(
            "share"
        ),
        "avg_days",
    )


def stage_paths(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return the candidate count and mean duration of each distinct path, with stages ordered by first visit."""
    first_visits = [
        F.min(when(col("stage") == position, struct("entered", "event_id", "stage")))
        for position in range(len(stages.valid))
    ]
    path = sort_array(array_compact(array(*first_visits)))
    paths = (
        _valid_visits(events, stages).groupBy("candidate_id").agg(path.alias("path"))
    )
    duration = array_max("path.entered") - array_min("path.entered")
    path_stats = paths.groupBy(col("path.stage").alias("stops")).agg(
        count("*").alias("n_candidates"), mean_days(duration).alias("avg_days")
    )
    path_label = array_join(
        transform("stops", lambda stage: label_at(stage, stages.valid)), " > "
    )
    return path_stats.select(path_label.alias("route"), "n_candidates", "avg_days")


def ordered_funnel(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Count the candidates who reached each step, and those who did so after completing the previous step.

    Events are processed in time order, and a candidate advances whenever an event matches the next step. To process
    long histories in parallel, each time bucket is reduced to a transition table that maps every possible starting
    state to its ending state. The tables are then applied in bucket order.
    """
    funnel = stages.funnel
    step_events = entries(events, [label for step in funnel for label in step.labels])
    # Encode each (second, step) pair as one integer that sorts by time and then by step.
    event_key = pmod("entered", lit(1 << _SPAN_BITS)) * len(funnel) + step_position(
        "stage_name", funnel
    )
    buckets = step_events.groupBy(
        "candidate_id", shiftright("entered", _SPAN_BITS).alias("span")
    ).agg(
        sort_array(collect_set(event_key.cast("int"))).alias("moments"),
        step_mask("stage_name", funnel).alias("reach"),
    )

    def advance_step(n_completed: Column, event_key: Column) -> Column:
        return n_completed + (event_key % len(funnel) == n_completed).cast("int")

    transition_table = transform(
        sequence(lit(0), lit(len(funnel))),
        lambda n_completed: aggregate("moments", n_completed, advance_step),
    )
    sorted_buckets = sort_array(
        collect_list(struct("span", transition_table.alias("leaves_at")))
    )
    candidate_progress = buckets.groupBy("candidate_id").agg(
        aggregate(
            sorted_buckets, lit(0), lambda acc, bucket: bucket["leaves_at"][acc]
        ).alias("done"),
        bit_or("reach").alias("reach"),
    )
    step_counts = [
        struct(
            lit(index + 1).alias("step_no"),
            lit(step.name).alias("step"),
            count_if(step_flag("reach", index) == 1).alias("n_reached"),
            count_if(col("done") > index).alias("n_in_order"),
        )
        for index, step in enumerate(funnel)
    ]
    return candidate_progress.agg(array(*step_counts).alias("rows")).select(
        inline("rows")
    )


def history_anomalies(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return one row per event and anomaly type: repeat, overlap, gap, after_terminal or backward."""
    history = with_epoch_seconds(entries(events), exited="exited_stage_at")
    history = history.select(
        "candidate_id", "event_id", "entered", "exited", "stage_name"
    )
    history = Timeline.of(
        history, _CANDIDATE_KEY, _ORDER_COLUMNS, find_hot_candidates(events)
    ).annotate(
        history,
        before=previous_row("stage_name", "entered", "exited"),
        after=next_row("entered"),
        last_exit=max_before("exited"),
    )
    entered = col("entered")
    previous_label = col("before.stage_name")
    anomaly_checks = {
        "overlap": col("last_exit") > entered,
        "gap": col("before.exited") < entered,
        "after_terminal": previous_label.isin(*stages.terminal),
        "backward": label_position("stage_name", stages.active)
        < label_position(previous_label, stages.active),
    }
    checks = anomaly_checks | {
        "shares_entry": entered.isin(col("before.entered"), col("after.entered"))
    }
    stay_key = ["candidate_id", "entered", "stage_name"]
    flagged = materialize(
        history.withColumns(checks)
        .filter(greatest(*checks))
        .select("event_id", *stay_key, *checks)
    )

    # Only the few events with the same entry time as an adjacent event can be duplicates.
    tied = flagged.filter("shares_entry")
    with_first_id = salted_lookup_join(
        tied,
        tied.groupBy(stay_key).agg(F.min("event_id").alias("first_id")),
        stay_key,
        "event_id",
    )
    duplicates = with_first_id.filter(col("event_id") > col("first_id")).withColumn(
        "anomaly", lit("repeat")
    )
    other_anomalies = explode_by_conditions(
        flagged, "anomaly", {name: col(name) for name in anomaly_checks}
    )
    return union_all(duplicates, other_anomalies).select(
        "event_id", "anomaly", "candidate_id"
    )
