"""Regression models for values that are often missing or implausible: pay expectations and interview scores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    isnotnull,
    lit,
    size,
    zeroifnull,
    zip_with,
)

from hirelens.frames import with_columns_computed_once
from hirelens.functions.numbers import clamp
from hirelens.functions.text import normalize_lowercase, normalize_string, words
from hirelens.models.features import (
    HIGHEST_PAY,
    LOWEST_PAY,
    TYPICAL_PAY,
    encode_category,
    is_before_cutoff,
    encode_experience,
    log_pay,
)
from hirelens.models.linear import with_estimate
from hirelens.operators.scorecards import HIGHEST_SCORE, LOWEST_SCORE, has_valid_score


def estimate_pay_expectations(candidates: DataFrame, train_before: date) -> DataFrame:
    """Predict pay expectations from role, location and experience with a log-linear (multiplicative) model."""
    tokens = concat(
        encode_category("role", normalize_lowercase("target_role")),
        words("target_role"),
        encode_category("location", normalize_lowercase("location")),
        encode_experience(),
    )
    is_train = is_before_cutoff("applied_at", train_before) & isnotnull(log_pay())
    predictions = with_estimate(
        candidates.filter(~is_train),
        candidates.filter(is_train),
        tokens,
        log_pay(),
        penalty=1,
    )
    pay = clamp(TYPICAL_PAY * exp(zeroifnull("estimate")), LOWEST_PAY, HIGHEST_PAY)
    return predictions.select(
        "candidate_id", "compensation_expectation", pay.alias("predicted_pay")
    )


def estimate_note_scores(scorecards: DataFrame, train_before: date) -> DataFrame:
    """Predict interview scores from the unigrams and bigrams in the interviewer's notes."""
    tokenized = with_columns_computed_once(
        scorecards.filter(normalize_string("notes") != ""), words=words("notes")
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    tokens = array_union("words", bigrams)
    is_train = is_before_cutoff("submitted_at", train_before) & coalesce(
        has_valid_score(), lit(False)
    )
    predictions = with_estimate(
        tokenized.filter(~is_train),
        tokenized.filter(is_train),
        tokens,
        col("score"),
        penalty=5,
    )
    score = coalesce("estimate", lit((LOWEST_SCORE + HIGHEST_SCORE) / 2))
    return predictions.select(
        "scorecard_id",
        "score",
        clamp(score, LOWEST_SCORE, HIGHEST_SCORE).alias("predicted_score"),
    )
