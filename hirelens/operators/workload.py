"""Workload and bottleneck metrics by day, recruiter and role."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    try_divide,
    when,
)

from hirelens.functions.labels import label_at, label_position
from hirelens.functions.text import normalize_string
from hirelens.functions.times import (
    SECONDS_PER_DAY,
    seconds_to_epoch_day,
    to_epoch_seconds,
    seconds_to_timestamp,
)
from hirelens.operators.events import (
    get_active_stays,
    find_hot_candidates,
    get_closed_stays,
    stage_filter,
)
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.scale.timeline import Timeline, max_before, running_sum
from hirelens.stages import STAGES, StageModel


def _valid_stays(events: DataFrame, stages: StageModel) -> DataFrame:
    return get_closed_stays(stage_filter(events, stages.active)).filter(
        col("seconds") >= 0
    )


def _stay_aggregates() -> list[Column]:
    return [
        count("*").alias("n_stays"),
        F.sum(col("seconds").cast("double")).alias("seconds"),
    ]


def owner_bottlenecks(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Count stays and stale stays per stage and recruiter; `pace` is their mean duration divided by the stage mean."""
    per_owner = _valid_stays(events, stages).groupBy(
        "stage_name", normalize_string("owner").alias("owner")
    )
    owner_stats = per_owner.agg(
        *_stay_aggregates(),
        count_if(col("seconds") > stages.stale_after_seconds).alias("n_stale"),
    )

    # Rank over the distinct values of n_stale: n stays can produce at most about sqrt(2n) of them.
    stale_histogram = owner_stats.groupBy("stage_name", "n_stale").agg(
        count("*").alias("n_owners"),
        F.sum("n_stays").alias("n_stays"),
        F.sum("seconds").alias("seconds"),
    )
    stage_window = Window.partitionBy("stage_name")
    owners_ahead = F.sum("n_owners").over(stage_window.orderBy(desc("n_stale"))) - col(
        "n_owners"
    )
    ranks = stale_histogram.select(
        "stage_name",
        "n_stale",
        (owners_ahead + 1).cast("int").alias("stale_rank"),
        (
            F.sum("seconds").over(stage_window) / F.sum("n_stays").over(stage_window)
        ).alias("stage_mean"),
    )
    mean_seconds = col("seconds") / col("n_stays")
    return owner_stats.join(ranks, ["stage_name", "n_stale"]).select(
        "stage_name",
        "owner",
        "n_stays",
        "n_stale",
        (mean_seconds / SECONDS_PER_DAY).alias("avg_days"),
        try_divide(mean_seconds, "stage_mean").alias("pace"),
        "stale_rank",
    )


def role_bottlenecks(
    events: DataFrame, candidates: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Return each role's slowest stage by mean stay duration, and its share of the role's total waiting time."""
    stage_index = label_position("stage_name", stages.active).alias("stage")
    stays = _valid_stays(events, stages).select(
        "candidate_id", "event_id", stage_index, "seconds"
    )
    roles = candidates.select(
        "candidate_id", normalize_string("target_role").alias("target_role")
    )
    stays = salted_lookup_join(
        stays,
        roles.filter(col("target_role") != ""),
        ["candidate_id"],
        "event_id",
        hot=find_hot_candidates(events),
    )
    per_stage = stays.groupBy("target_role", "stage").agg(*_stay_aggregates())
    sort_key = struct(col("seconds") / col("n_stays"), -col("stage"))
    per_role = per_stage.groupBy("target_role").agg(
        max_by(struct("stage", "n_stays", "seconds"), sort_key).alias("slowest"),
        F.sum("seconds").alias("total"),
    )
    return per_role.select(
        "target_role",
        label_at("slowest.stage", stages.active).alias("stage_name"),
        "slowest.n_stays",
        (col("slowest.seconds") / col("slowest.n_stays") / SECONDS_PER_DAY).alias(
            "avg_days"
        ),
        try_divide("slowest.seconds", "total").alias("time_share"),
    )


def owner_peak_load(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Find each recruiter's peak number of concurrent stays and when it first occurred, using a sweep line."""
    assigned = events.withColumn("owner", normalize_string("owner")).filter(
        col("owner") != ""
    )
    stays = get_active_stays(assigned, stages).filter(
        col("is_open") | (col("exited") > col("entered"))
    )
    endpoints = stack(lit(2), "entered", lit(1), "exited", lit(-1)).alias(
        "moment", "change"
    )
    deltas = stays.select("owner", "event_id", endpoints).filter(isnotnull("moment"))
    # Exits sort before entries in the same second, so back-to-back stays do not count as overlapping.
    timeline = Timeline.of(
        deltas,
        ["owner"],
        ["moment", "change", "event_id"],
        HotGroups.find(assigned, ["owner"]),
    )
    loads = timeline.annotate(deltas, load=running_sum("change")).filter(
        col("change") > 0
    )
    peaks = loads.groupBy("owner").agg(
        count("*").alias("n_stays"),
        F.min(struct((-col("load")).alias("slack"), "moment")).alias("peak"),
    )
    return peaks.select(
        "owner",
        "n_stays",
        (-col("peak.slack")).alias("peak_load"),
        seconds_to_timestamp("peak.moment").alias("peak_at"),
    )


def daily_stage_occupancy(
    events: DataFrame, as_of: date, stages: StageModel = STAGES
) -> DataFrame:
    """Count total and stale candidates in each active stage at midnight, for each day up to `as_of`.

    To avoid exploding stays into daily rows, each stay contributes +1 at its start and -1 at its end. The
    running sums are then computed over one row per stage and day.
    """
    last_day = to_epoch_seconds(as_of) // SECONDS_PER_DAY
    deltas = _occupancy_changes(events, last_day, stages)

    # Emit a row for every stage on each day that any stage changes, so that all series start on the same day.
    all_stages = explode(sequence(lit(0), lit(len(stages.active) - 1)))
    stage_mask = (col("stage") == col("series")).cast("long")
    daily_deltas = deltas.withColumn("series", all_stages).groupBy("series", "day")
    daily_deltas = daily_deltas.agg(
        *(
            F.sum(col(name) * stage_mask).alias(name)
            for name in ("n_candidates", "n_stale")
        )
    )

    stage_window = Window.partitionBy("series").orderBy("day")
    occupancy = daily_deltas.filter(col("day") <= last_day).select(
        label_at("series", stages.active).alias("stage_name"),
        sequence("day", lead("day", default=last_day + 1).over(stage_window) - 1).alias(
            "days"
        ),
        *(
            F.sum(name).over(stage_window).alias(name)
            for name in ("n_candidates", "n_stale")
        ),
    )
    return occupancy.withColumn("day", explode("days")).select(
        date_from_unix_date("day").alias("snapshot_date"),
        "stage_name",
        "n_candidates",
        "n_stale",
    )


def _occupancy_changes(
    events: DataFrame, last_day: int, stages: StageModel
) -> DataFrame:
    """Compute the `n_candidates` and `n_stale` deltas per `stage` and `day`. Every entry day is included."""
    entered = col("entered")
    stays = get_active_stays(events, stages).select(
        "candidate_id",
        label_position("stage_name", stages.active).alias("stage"),
        "entered",
        "event_id",
        when(col("is_open"), last_day)
        .otherwise(seconds_to_epoch_day(col("exited") - 1))
        .alias("last"),
    )
    keys = ["candidate_id", "stage"]
    hot_groups = HotGroups.find(
        events, ["candidate_id", label_position("stage_name", stages.active)]
    )
    stays = Timeline.of(stays, keys, ["entered", "event_id"], hot_groups).annotate(
        stays, covered=max_before("last")
    )

    def build_delta(day: Column, n_candidates: int, n_stale: int) -> Column:
        return struct(
            day.alias("day"),
            lit(n_candidates).alias("n_candidates"),
            lit(n_stale).alias("n_stale"),
        )

    def build_interval_deltas(
        first_day: Column, n_candidates: int, n_stale: int
    ) -> list[Column]:
        # Skip days covered by the candidate's earlier stays to avoid double counting.
        first_day = greatest(first_day, col("covered") + 1)
        is_nonempty = first_day <= col("last")
        return [
            build_delta(when(is_nonempty, first_day), n_candidates, n_stale),
            build_delta(when(is_nonempty, col("last") + 1), -n_candidates, -n_stale),
        ]

    delta_array = array(
        build_delta(seconds_to_epoch_day(entered), 0, 0),
        *build_interval_deltas(
            seconds_to_epoch_day(entered - 1) + 1, n_candidates=1, n_stale=0
        ),
        *build_interval_deltas(
            seconds_to_epoch_day(entered + stages.stale_after_seconds) + 1,
            n_candidates=0,
            n_stale=1,
        ),
    )
    deltas = stays.select("stage", inline(delta_array)).filter(isnotnull("day"))
    return deltas.groupBy("stage", "day").agg(
        *(F.sum(name).alias(name) for name in ("n_candidates", "n_stale"))
    )
