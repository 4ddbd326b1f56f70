"""Candidate and interviewer metrics derived from interview scorecards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    max_by,
    nullifzero,
    size,
    struct,
    when,
)

from hirelens.frames import (
    collect_distinct_values,
    top_n_per_group,
    union_all,
    filter_valid_times,
    with_columns_computed_once,
)
from hirelens.functions.text import normalize_string
from hirelens.functions.times import SECONDS_PER_HOUR
from hirelens.operators.events import entries, stage_filter, get_candidates_in_stages
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.scale.timeline import as_of_join
from hirelens.stages import STAGES, StageModel

LOWEST_SCORE, HIGHEST_SCORE = 1, 5

# Competencies that every interviewer is asked to score, in scorecard order.
COMPETENCIES = ("Craft", "Reasoning", "Teamwork", "Delivery", "Clarity")

_FEW_STAGES = 1_000


def has_valid_score() -> Column:
    return col("score").between(LOWEST_SCORE, HIGHEST_SCORE)


def _normalized_scores(scorecards: DataFrame) -> DataFrame:
    normalized = with_columns_computed_once(
        scorecards.filter(has_valid_score()),
        interviewer=normalize_string("interviewer_name"),
        subject=normalize_string("competency"),
    )
    return normalized.filter((col("interviewer") != "") & (col("subject") != ""))


def _latest_valid_scores(scorecards: DataFrame) -> DataFrame:
    """Return the latest valid `score` per `candidate_id`, `interviewer` and `subject` (the competency)."""
    versions = _normalized_scores(scorecards).groupBy(
        "candidate_id", "interviewer", "subject"
    )
    return versions.agg(max_by("score", "scorecard_id").alias("score"))


def candidate_score_summary(scorecards: DataFrame) -> DataFrame:
    """Return score statistics and the weakest competency per candidate, using the latest version of each score."""
    grouping_sets = [["candidate_id", "subject"], ["candidate_id", "interviewer"]]
    subtotals = _latest_valid_scores(scorecards).groupingSets(
        grouping_sets, "candidate_id", "subject", "interviewer"
    )
    subtotals = subtotals.agg(
        count("*").alias("n"),
        F.sum("score").alias("total"),
        F.min("score").alias("low"),
        F.max("score").alias("high"),
    )

    def when_subject_row(value: Column) -> Column:
        return when(isnotnull("subject"), value)

    return subtotals.groupBy("candidate_id").agg(
        count("interviewer").alias("n_interviewers"),
        F.sum(when_subject_row(col("n"))).alias("n_scores"),
        (F.sum("total") / F.sum("n")).alias("avg_score"),
        F.min("low").alias("min_score"),
        F.max("high").alias("max_score"),
        F.min(when_subject_row(struct(col("total") / col("n"), "subject")))[
            "subject"
        ].alias("weakest_competency"),
    )


def partial_scorecards(
    scorecards: DataFrame, competencies: Sequence[str] = COMPETENCIES
) -> DataFrame:
    """Return the scorecards (one per candidate and interviewer) missing a valid score for at least one competency."""
    normalized = scorecards.select(
        "candidate_id",
        normalize_string("interviewer_name").alias("interviewer_name"),
        when(has_valid_score(), normalize_string("competency")).alias("covered"),
    )
    missing = (
        when(~bool_or(col("covered").eqNullSafe(name)), name) for name in competencies
    )
    coverage = normalized.groupBy("candidate_id", "interviewer_name").agg(
        array_compact(array(*missing)).alias("missing")
    )
    return coverage.filter(size("missing") > 0).select(
        "candidate_id",
        "interviewer_name",
        size("missing").alias("n_missing"),
        array_join("missing", ",").alias("missing_competencies"),
    )


def interviewer_calibration(scorecards: DataFrame) -> DataFrame:
    """Compare each interviewer's scores with peer scores for the same candidate and competency.

    The peer total is the panel total minus the interviewer's own score, which avoids a pairwise self-join.
    """
    panel_keys = ["candidate_id", "subject"]
    scores = _latest_valid_scores(scorecards)
    panels = scores.groupBy(panel_keys).agg(
        count("*").alias("panel_size"), F.sum("score").alias("panel_total")
    )
    scores = salted_lookup_join(
        scores,
        panels,
        panel_keys,
        "interviewer",
        hot=HotGroups.find(_normalized_scores(scorecards), panel_keys),
    )

    score = col("score")
    n_peers = nullifzero(col("panel_size") - 1)
    peer_total = col("panel_total") - score
    # Use integer arithmetic so that rounding error cannot exclude a difference of exactly 1.
    agrees = F.abs(score * n_peers - peer_total) <= n_peers
    return scores.groupBy(col("interviewer").alias("interviewer_name")).agg(
        count("*").alias("n_scores"),
        count(n_peers).alias("n_compared"),
        avg(when(n_peers > 0, score)).alias("own_avg"),
        avg(peer_total / n_peers).alias("peer_avg"),
        avg(agrees.cast("int")).alias("agreement"),
    )


def scorecard_turnaround(scorecards: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the hours from the start of the interview stage to scorecard submission, per interviewer."""
    join_keys = ["candidate_id", "stage_name"]
    stage_scorecards = scorecards.withColumnRenamed("interview_stage", "stage_name")
    submissions = filter_valid_times(stage_scorecards, moment="submitted_at")
    submissions = submissions.select(
        *join_keys,
        "moment",
        normalize_string("interviewer_name").alias("interviewer_name"),
    )
    # Usually only a few stages have interviews, so skip reading events for the other stages.
    events = stage_filter(
        events,
        collect_distinct_values(stage_scorecards, "stage_name", _FEW_STAGES) or (),
    )
    stage_starts = entries(events).select(*join_keys, col("entered").alias("moment"))
    hot_groups = HotGroups.find(
        union_all(stage_scorecards.select(join_keys), events.select(join_keys)),
        join_keys,
    )
    matched = as_of_join(
        submissions.distinct(),
        stage_starts,
        join_keys,
        "moment",
        "interviewer_name",
        hot_groups,
    )
    delay = col("moment") - col("match.moment")
    return matched.groupBy("interviewer_name").agg(
        count("*").alias("n_submissions"),
        count_if(isnull("match")).alias("n_unmatched"),
        (avg(delay) / SECONDS_PER_HOUR).alias("avg_hours"),
        (F.max(delay) / SECONDS_PER_HOUR).alias("max_hours"),
    )


def role_shortlist(
    candidates: DataFrame,
    scorecards: DataFrame,
    events: DataFrame,
    top_n: int = 10,
    min_scores: int = 5,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Return the top-scoring candidates to re-engage per role, excluding those who were hired or withdrew."""
    per_candidate = scorecards.filter(has_valid_score()).groupBy("candidate_id")
    scored = per_candidate.agg(
        count("*").alias("n_scores"), avg("score").alias("avg_score")
    )
    roles = candidates.select(
        "candidate_id", normalize_string("target_role").alias("target_role")
    )
    eligible = (
        scored.filter(col("n_scores") >= min_scores)
        .join(
            get_candidates_in_stages(events, stages.hired, stages.withdrawn),
            "candidate_id",
            "left_anti",
        )
        .join(roles.filter(col("target_role") != ""), "candidate_id")
    )
    shortlist = top_n_per_group(
        eligible,
        ["target_role"],
        [desc("avg_score"), desc("n_scores"), "candidate_id"],
        top_n,
    )
    return shortlist.select(
        "target_role", "place", "candidate_id", "n_scores", "avg_score"
    )
