"""Classifiers for recruiting outcomes: reaching an interview, accepting an offer and going stale in a stage."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    size,
    weekday,
    when,
)

from hirelens.frames import with_columns_computed_once, with_epoch_seconds
from hirelens.functions.text import normalize_lowercase, parse_skills, words
from hirelens.functions.times import seconds_to_date, to_epoch_seconds
from hirelens.models.features import (
    encode_category,
    is_before_cutoff,
    encode_experience,
    encode_thermometer,
    log_pay,
)
from hirelens.models.linear import with_probability
from hirelens.operators.events import (
    find_hot_candidates,
    get_closed_stays,
    stage_filter,
    with_stage_flag,
)
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.sources.scratch import materialize, materialize_with_metrics
from hirelens.stages import STAGES, StageModel

# Pseudo-count used to smooth each owner's stale rate toward the overall rate.
_PRIOR_STAYS = 20


def interview_propensity(
    candidates: DataFrame,
    events: DataFrame,
    train_before: date,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Predict the probability that an application reaches an interview, from role, experience, channel and skills."""
    tokens = concat(
        encode_category("channel", normalize_lowercase("source_channel")),
        words("target_role"),
        col("skills"),
        encode_thermometer("breadth", size("skills"), range(2, 10), typical=5),
        encode_experience(),
    )
    labeled = with_stage_flag(
        candidates, events, "reached_interview", *stages.labels_of("interview")
    )
    labeled = with_columns_computed_once(labeled, skills=parse_skills("skills_text"))
    is_train = is_before_cutoff("applied_at", train_before)
    label = col("reached_interview")
    predictions = with_probability(
        labeled.filter(~is_train), labeled.filter(is_train), tokens, label, penalty=50
    )
    return predictions.select("candidate_id", "reached_interview", "probability")


def offer_acceptance(
    candidates: DataFrame,
    events: DataFrame,
    train_before: date,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Predict the probability that a candidate's first offer leads to a hire, from their application features."""
    stage = col("stage_name")
    offer_hire_events = with_epoch_seconds(
        stage_filter(events, [stages.offer, stages.hired]), entered="entered_stage_at"
    )
    offers = offer_hire_events.groupBy("candidate_id").agg(
        F.min(when(stage == stages.offer, col("entered"))).alias("offered"),
        bool_or(stage == stages.hired).alias("hired"),
    )
    offers = offers.filter(isnotnull("offered")).join(candidates, "candidate_id")
    tokens = concat(
        encode_category("channel", normalize_lowercase("source_channel")),
        encode_category("location", normalize_lowercase("location")),
        words("target_role"),
        encode_thermometer("pay", 10 * log_pay(), range(-8, 9)),
        encode_experience(),
    )
    is_train = col("offered") < to_epoch_seconds(train_before)
    predictions = with_probability(
        offers.filter(~is_train),
        offers.filter(is_train),
        tokens,
        col("hired"),
        penalty=10,
    )
    return predictions.select("candidate_id", "hired", "probability")


def stale_risk(
    events: DataFrame,
    candidates: DataFrame,
    train_before: date,
    stages: StageModel = STAGES,
) -> DataFrame:
    """Predict the probability that time in stage exceeds the stale threshold, from stage, owner, role and entry time.

    Owner cardinality grows with the data, so each owner is target-encoded by their historical stale rate.
    """
    cutoff = to_epoch_seconds(train_before)
    is_train = col("exited") < cutoff
    is_stale = col("is_stale")
    stays = get_closed_stays(stage_filter(events, stages.active)).filter(
        col("seconds") >= 0
    )
    roles = candidates.select(
        "candidate_id", normalize_lowercase("target_role").alias("role")
    )
    stays = salted_lookup_join(
        stays, roles, ["candidate_id"], "event_id", "left", find_hot_candidates(events)
    ).select(
        "event_id",
        "stage_name",
        "role",
        "entered",
        "exited",
        normalize_lowercase("owner").alias("owner"),
        (col("seconds") > stages.stale_after_seconds).alias("is_stale"),
    )
    stays, metrics = materialize_with_metrics(
        stays, n=count_if(is_train), n_stale=count_if(is_train & is_stale)
    )
    overall_rate = lit((metrics["n_stale"] + 1) / (metrics["n"] + 2))
    owner_rate = (count_if(is_stale) + _PRIOR_STAYS * overall_rate) / (
        count("*") + _PRIOR_STAYS
    )
    log_odds_ratio = (_log_odds(owner_rate) - _log_odds(overall_rate)).alias(
        "owner_record"
    )
    owner_encodings = materialize(
        stays.filter(is_train).groupBy("owner").agg(log_odds_ratio)
    )
    stays = salted_lookup_join(stays, owner_encodings, ["owner"], "event_id", "left")
    tokens = concat(
        encode_category("stage", col("stage_name")),
        encode_category("role", col("role")),
        encode_category("weekday", weekday(seconds_to_date("entered"))),
        encode_thermometer("owner", 4 * col("owner_record"), range(-8, 9)),
    )
    holdout_df = stays.filter(col("entered") >= cutoff)
    predictions = with_probability(
        holdout_df, stays.filter(is_train), tokens, is_stale, penalty=10
    )
    return predictions.select("event_id", "is_stale", "probability")


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
