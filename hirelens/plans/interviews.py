"""Analyses of interview scorecards."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import leniency, scorecards
from hirelens.sources.store import Store


def candidate_score_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Summarise each candidate's interview scores, using only the latest version of each score.

    The summary supports hiring decisions and identifies the competency that needs further review.
    """
    return scorecards.candidate_score_summary(Store(spark, store_dir).scorecards)


def partial_scorecards(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the scorecards that are missing a competency.

    The completion rate does not reveal these, because it treats any single score as complete.
    """
    return scorecards.partial_scorecards(Store(spark, store_dir).scorecards)


def interviewer_calibration(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare each interviewer's scores with peer scores for the same candidate and competency.

    A large deviation from the peer mean indicates a strict or lenient interviewer, regardless of candidate mix.
    """
    return scorecards.interviewer_calibration(Store(spark, store_dir).scorecards)


def scorecard_turnaround(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute each interviewer's time from the start of the interview stage to feedback submission.

    Late feedback delays the decision and is a common cause of stale panel stages.
    """
    store = Store(spark, store_dir)
    return scorecards.scorecard_turnaround(store.scorecards, store.events)


def role_shortlist(spark: SparkSession, store_dir: str, places: int = 10) -> DataFrame:
    """Return the top-scoring candidates per role, excluding those who were hired or withdrew.

    They have already been assessed, so they are the first to contact when the role reopens.
    """
    store = Store(spark, store_dir)
    return scorecards.role_shortlist(
        store.candidates, store.scorecards, store.events, places
    )


def leniency_adjusted_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return candidate scores adjusted for interviewer leniency.

    Use them to compare candidates interviewed by different panels.
    """
    return leniency.leniency_adjusted_scores(Store(spark, store_dir).scorecards)
