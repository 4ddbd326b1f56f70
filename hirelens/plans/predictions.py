"""Jobs that train and apply models on the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens import defaults
from hirelens.models import estimates, forecast, outcomes, skill_models, themes
from hirelens.sources.store import Store


def interview_propensity(
    spark: SparkSession, store_dir: str, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that each recent application reaches an interview.

    Use it for interviewer capacity planning, not hiring decisions: the model inherits the biases of past decisions.
    """
    store = Store(spark, store_dir)
    return outcomes.interview_propensity(store.candidates, store.events, train_before)


def offer_acceptance_model(
    spark: SparkSession, store_dir: str, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that each recent offer results in a hire.

    A low probability suggests keeping a backup candidate engaged.
    """
    store = Store(spark, store_dir)
    return outcomes.offer_acceptance(store.candidates, store.events, train_before)


def stale_risk_model(
    spark: SparkSession, store_dir: str, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Predict, at stage entry, the probability that the time in stage exceeds seven days.

    This lets recruiters intervene before the stage interval becomes stale.
    """
    store = Store(spark, store_dir)
    return outcomes.stale_risk(store.events, store.candidates, train_before)


def pay_expectation_model(
    spark: SparkSession, store_dir: str, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Estimate pay expectations from role, location and experience.

    The estimate is used to impute missing or implausible stated expectations.
    """
    return estimates.estimate_pay_expectations(
        Store(spark, store_dir).candidates, train_before
    )


def note_score_model(
    spark: SparkSession, store_dir: str, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Predict scores from interviewers' written notes.

    Predictions impute missing scores. A recorded score far from its prediction may be a data entry error.
    """
    return estimates.estimate_note_scores(
        Store(spark, store_dir).scorecards, train_before
    )


def role_suggestion(
    spark: SparkSession, store_dir: str, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Suggest a target role from a candidate's skills, mainly for applications with no role.

    These applications appear in no role's funnel, so recruiters overlook them.
    """
    return skill_models.suggest_roles(Store(spark, store_dir).candidates, train_before)


def skill_segments(
    spark: SparkSession, store_dir: str, n_segments: int = 12
) -> DataFrame:
    """Cluster applicants into sourcing segments by skill similarity.

    Segments span roles, so they help find candidates who applied for a different role.
    """
    return skill_models.skill_segments(Store(spark, store_dir).candidates, n_segments)


def weekly_volume_forecast(
    spark: SparkSession,
    store_dir: str,
    start: date = defaults.FORECAST_START,
    n_weeks: int = 12,
) -> DataFrame:
    """Forecast each funnel step's weekly volume and return it alongside the actuals.

    Set `start` to a past date to backtest, or to next Monday for planning.
    """
    return forecast.weekly_volume_forecast(
        Store(spark, store_dir).events, start, n_weeks
    )


def feedback_themes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Extract recurring themes from interviewers' notes and identify those associated with rejection.

    Shows why candidates are rejected, in the interviewers' own words.
    """
    store = Store(spark, store_dir)
    return themes.feedback_themes(store.scorecards, store.events)
