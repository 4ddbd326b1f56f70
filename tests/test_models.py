"""Tests for the ML jobs: holdout accuracy, data leakage, and valid output on edge-case or empty data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy
import pandas
import pytest
from pyspark.sql.functions import col, when

from hirelens.defaults import FORECAST_START, TRAIN_BEFORE
from hirelens.models import estimates, forecast, outcomes, skill_models, themes
from hirelens.models.features import HIGHEST_PAY, LOWEST_PAY, is_before_cutoff
from hirelens.plain_sql import load_sql
from hirelens.plans import predictions
from hirelens.schemas import CANDIDATES, SCORECARDS
from hirelens.sources.store import Store
from tests.compare import run_sql
from tests.rows import collect_column, create_events_df, create_table_df, collect_tuples
from tests.traffic import measure_shuffle_bytes

# Maps each job to its prediction column and that column's inclusive lower and upper bounds.
PREDICTION_RANGES = {
    predictions.interview_propensity: ("probability", 0, 1),
    predictions.offer_acceptance_model: ("probability", 0, 1),
    predictions.stale_risk_model: ("probability", 0, 1),
    predictions.pay_expectation_model: ("predicted_pay", LOWEST_PAY, HIGHEST_PAY),
    predictions.note_score_model: ("predicted_score", 1, 5),
    predictions.role_suggestion: ("suggested_role", "A", "Z"),
    predictions.skill_segments: ("segment", 0, 11),
    predictions.weekly_volume_forecast: ("forecast", 0, 1_000),
    predictions.feedback_themes: ("rejection_rate", 0, 1),
}


@pytest.fixture
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


def to_pandas(df) -> pandas.DataFrame:
    return df.toArrow().to_pandas()


def compute_relative_mae(actual: pandas.Series, predicted: pandas.Series) -> float:
    return (actual - predicted).abs().mean() / (actual - actual.median()).abs().mean()


@pytest.mark.parametrize("job", PREDICTION_RANGES, ids=lambda job: job.__name__)
def test_predictions_are_unique_and_in_range_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, job
):
    prediction_col, low, high = PREDICTION_RANGES[job]
    edge_case_df = job(spark, awkward_dir)
    empty_df = job(spark, empty_dir)
    rows = edge_case_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) > 0
    assert all(low <= row[prediction_col] <= high for row in rows + empty_df.collect())
    assert edge_case_df.dtypes == empty_df.dtypes


@pytest.mark.parametrize(
    ("job", "floor"),
    [
        (predictions.interview_propensity, 0.66),
        (predictions.offer_acceptance_model, 0.64),
        (predictions.stale_risk_model, 0.70),
    ],
)
def test_outcome_models_meet_minimum_holdout_auc(spark, large_dir, job, floor):
    result = to_pandas(job(spark, large_dir))
    is_positive = result.iloc[:, 1]
    mean_rank = result.probability.rank()[is_positive].mean()
    auc = (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
    assert auc >= floor


def test_pay_model_beats_median_baseline_on_holdout(spark, sample_dir):
    result = to_pandas(predictions.pay_expectation_model(spark, sample_dir))
    result = result[result.compensation_expectation.between(LOWEST_PAY, HIGHEST_PAY)]
    assert (
        compute_relative_mae(result.compensation_expectation, result.predicted_pay)
        <= 0.45
    )


def test_note_score_model_beats_median_baseline_on_holdout(spark, sample_dir):
    result = to_pandas(
        predictions.note_score_model(spark, sample_dir).where("score BETWEEN 1 AND 5")
    )
    assert compute_relative_mae(result.score, result.predicted_score) <= 0.55


def test_role_suggestion_meets_minimum_holdout_accuracy(spark, sample_dir):
    result = to_pandas(predictions.role_suggestion(spark, sample_dir).dropna())
    assert (result.target_role == result.suggested_role).mean() >= 0.85


def test_segments_explain_at_least_ten_percent_of_skill_variance(spark, sample_dir):
    segments = (
        to_pandas(predictions.skill_segments(spark, sample_dir))
        .set_index("candidate_id")
        .sort_index()
    )
    skill_matrix = (
        run_sql(load_sql("held_skills"), sample_dir)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
    )
    assert skill_matrix.sum(axis=1).to_dict() == segments.n_skills.to_dict()
    vectors = skill_matrix.div(numpy.sqrt(segments.n_skills), axis=0)
    within_cluster_sse = (
        ((vectors - vectors.groupby(segments.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert within_cluster_sse <= 0.9 * ((vectors - vectors.mean()) ** 2).sum().sum()


def test_forecast_is_accurate_and_ignores_future_events(spark, large_dir):
    events_df = Store(spark, large_dir).events
    full, truncated = (
        to_pandas(
            forecast.weekly_volume_forecast(df, FORECAST_START).orderBy(
                "step", "week_start"
            )
        )
        for df in (
            events_df,
            events_df.where(is_before_cutoff("entered_stage_at", FORECAST_START)),
        )
    )
    assert (
        len(full) == 72
        and (full.actual - full.forecast).abs().sum() <= 0.1 * full.actual.sum()
    )
    assert full.forecast.equals(truncated.forecast) and truncated.actual.sum() == 0


def test_forecast_rejects_non_monday_start(spark):
    with pytest.raises(ValueError, match="Monday"):
        forecast.weekly_volume_forecast(create_events_df(spark), date(2026, 1, 6))


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    store = Store(spark, awkward_dir)

    def assert_same_predictions(expected_df, actual_df) -> None:
        expected, actual = (
            {row[0]: row[-1] for row in df.collect()} for df in (expected_df, actual_df)
        )
        assert expected == pytest.approx(actual)

    def mask_holdout_labels(df, label_col: str, time_col: str):
        return df.withColumn(
            label_col, when(is_before_cutoff(time_col, TRAIN_BEFORE), col(label_col))
        )

    inputs = store.candidates, mask_holdout_labels(
        store.candidates, "compensation_expectation", "applied_at"
    )
    assert_same_predictions(
        *(estimates.estimate_pay_expectations(df, TRAIN_BEFORE) for df in inputs)
    )
    inputs = store.scorecards, mask_holdout_labels(
        store.scorecards, "score", "submitted_at"
    )
    assert_same_predictions(
        *(estimates.estimate_note_scores(df, TRAIN_BEFORE) for df in inputs)
    )
    train_df = store.candidates.where(is_before_cutoff("applied_at", TRAIN_BEFORE))
    inputs = store.events, store.events.join(train_df, "candidate_id", "left_semi")
    assert_same_predictions(
        *(
            outcomes.interview_propensity(store.candidates, df, TRAIN_BEFORE)
            for df in inputs
        )
    )


@pytest.mark.parametrize("n_past", [0, 1, 2])
def test_models_handle_little_or_no_training_data(spark, n_past):
    profile = {
        "applied_at": "2024-01-01",
        "target_role": "Analyst",
        "skills_text": "sql",
    }
    train_rows = [
        profile | {"compensation_expectation": 50_000 + 1_000 * n}
        for n in range(n_past)
    ]
    candidates_df = create_table_df(
        spark, CANDIDATES, *train_rows, {"skills_text": "unseen"}
    )
    notes = [
        {"submitted_at": "2024-01-01", "notes": "?!", "score": 2 + n}
        for n in range(n_past)
    ]
    scorecards_df = create_table_df(spark, SCORECARDS, *notes, {"notes": "unseen"})

    assert (
        0
        < outcomes.interview_propensity(
            candidates_df, create_events_df(spark, (1, "Panel")), TRAIN_BEFORE
        ).first()[-1]
        < 1
    )
    assert (
        LOWEST_PAY
        < estimates.estimate_pay_expectations(candidates_df, TRAIN_BEFORE).first()[-1]
        < HIGHEST_PAY
    )
    assert (
        1 < estimates.estimate_note_scores(scorecards_df, TRAIN_BEFORE).first()[-1] < 5
    )
    assert skill_models.suggest_roles(candidates_df, TRAIN_BEFORE).first()[-1] == (
        "Analyst" if n_past else None
    )
    assert (
        len(set(collect_column(skill_models.skill_segments(candidates_df), "segment")))
        == min(n_past, 1) + 1
    )


def test_feedback_themes_finds_known_phrases_and_rejection_lift(spark):
    # These notes are synthetic test data.
    subjects = ("pricing", "sizing", "routing", "testing", "planning")
    notes = [
        {
            "candidate_id": n,
            "notes": f"{'Needed many hints for' if n % 2 else 'Shone at'} {subjects[n % 5]}. Was late.",
        }
        for n in range(100)
    ]
    decisions_df = create_events_df(
        spark, *((n, "Rejected" if n % 2 else "Hired") for n in range(100))
    )
    scorecards_df = create_table_df(spark, SCORECARDS, *notes, *notes)
    actual = collect_tuples(
        themes.feedback_themes(scorecards_df, decisions_df),
        "theme",
        "n_candidates",
        "lift",
    )
    assert (actual[0], actual[-1]) == (
        ("needed many hints for", 50, 2.0),
        ("shone at", 50, 0.0),
    )
    assert {("was late", 100, 1.0), ("pricing", 20, 1.0)} < set(actual)


def test_feedback_themes_scores_long_and_rare_phrases(spark):
    # These notes are synthetic test data.
    long_phrase = " ".join(f"step{n}" for n in range(20))
    notes = [{"candidate_id": n, "notes": f"topic{n % 150}"} for n in range(1_500)]
    notes += [{"candidate_id": n, "notes": long_phrase} for n in range(5)]
    decisions_df = create_events_df(
        spark, *((n, "Rejected" if n < 5 else "Hired") for n in range(1_500))
    )
    actual = collect_column(
        themes.feedback_themes(
            create_table_df(spark, SCORECARDS, *notes), decisions_df
        ),
        "theme",
    )
    assert len(actual) == 151 and actual[0] == long_phrase


def test_suggest_roles_supports_700_distinct_roles(spark):
    profiles = [
        {"target_role": f"Role {n}", "skills_text": f"skill {n}, email"}
        for n in range(700)
    ]
    candidates_df = create_table_df(
        spark,
        CANDIDATES,
        *(profile | {"applied_at": "2024-01-01"} for profile in profiles),
        *profiles,
    )
    assert (
        skill_models.suggest_roles(candidates_df, TRAIN_BEFORE)
        .where("suggested_role = target_role")
        .count()
        == 700
    )


def test_skill_shared_by_many_roles_does_not_inflate_shuffle_size(spark):
    def measure_shuffle_for_roles(n_roles: int) -> int:
        candidates_df = spark.range(10_000).selectExpr(
            "id AS candidate_id",
            f"concat('Role ', id % {n_roles}) AS target_role",
            "concat('email, skill ', id) AS skills_text",
            "if(id < 1000, '2024-01-01', NULL) AS applied_at",
        )
        return measure_shuffle_bytes(
            spark,
            lambda: skill_models.suggest_roles(candidates_df, TRAIN_BEFORE).toArrow(),
        )

    assert 0 < measure_shuffle_for_roles(300) <= 1.5 * measure_shuffle_for_roles(3)


def test_suggests_most_likely_role_across_applicant_blocks_and_role_shards(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(skill_models, "_SKILLS_PER_BLOCK", 100)
    monkeypatch.setattr(skill_models, "_VOTES_PER_SHARE", 20)
    rng = random.Random(0)
    # Roles come in pairs with identical training examples; ties go to the name that sorts last.
    skill_lists = [rng.sample(range(30), 3) for _ in range(40)]
    train_rows = [
        (f"{prefix} {n % 7}", skills)
        for n, skills in enumerate(skill_lists)
        for prefix in ("Role", "Rôle")
    ]
    holdout_skills = [rng.sample(range(40), rng.randint(1, 5)) for _ in range(150)]
    role_counts = Counter(role for role, _ in train_rows)
    role_skill_counts = Counter(
        (role, skill) for role, skills in train_rows for skill in skills
    )
    n_skills = len({skill for _, skill in role_skill_counts})

    def predict_role(skills: list[int]) -> str:
        def score(role: str) -> float:
            gain = (
                sum(
                    round(math.log1p(role_skill_counts[role, skill] / 0.05) * 1e6)
                    for skill in skills
                )
                / 1e6
            )
            return (
                math.log(role_counts[role])
                + len(skills)
                * math.log(0.05 / (3 * role_counts[role] + 0.05 * n_skills))
                + gain
            )

        scored_roles = [
            (score(role), role)
            for role in role_counts
            if any(role_skill_counts[role, skill] for skill in skills)
        ]
        return max(
            scored_roles or [(count, role) for role, count in role_counts.items()]
        )[1]

    def make_profile(skills: list[int], **extra_fields: str) -> dict:
        return {"skills_text": ",".join(map(str, skills)), **extra_fields}

    train_profiles = (
        make_profile(skills, target_role=role, applied_at="2024-01-01")
        for role, skills in train_rows
    )
    result_df = skill_models.suggest_roles(
        create_table_df(
            spark, CANDIDATES, *map(make_profile, holdout_skills), *train_profiles
        ),
        TRAIN_BEFORE,
    )
    assert sorted(collect_tuples(result_df, "candidate_id", "suggested_role")) == list(
        enumerate(map(predict_role, holdout_skills), 1)
    )


def test_rarest_of_60_000_words_affects_prediction(spark):
    common_notes = [
        {"notes": " ".join(f"w{100 * n + k}" for k in range(100)), "score": 2}
        for n in range(600)
    ] * 2
    train_rows = [
        note | {"submitted_at": "2024-01-01"}
        for note in (*common_notes, {"notes": "superb", "score": 5})
    ]
    scorecards_df = create_table_df(
        spark, SCORECARDS, {"notes": "superb"}, {"notes": "unheard"}, *train_rows
    )
    predicted = dict(
        collect_tuples(
            estimates.estimate_note_scores(scorecards_df, TRAIN_BEFORE),
            "scorecard_id",
            "predicted_score",
        )
    )
    assert predicted[1] > predicted[2] + 0.01


def test_forecast_learns_seasonality_from_all_prior_years(spark):
    volumes = {
        week: 10
        for first_week in (-4, -56, -108)
        for week in range(first_week, first_week + 16)
    } | {-99: 160}
    week_starts = {
        week: (FORECAST_START + timedelta(weeks=week)).isoformat() for week in volumes
    }
    events_df = create_events_df(
        spark,
        *(
            (n, "Offer", week_starts[week])
            for week, volume in volumes.items()
            for n in range(volume)
        ),
    )
    offers_df = (
        forecast.weekly_volume_forecast(events_df, FORECAST_START)
        .where("step = 'offer'")
        .orderBy("week_start")
    )
    # Two years ago the five-week mean centered on week 6 was 40: a factor of (40 + 20) / (10 + 20) = 2. Last year's is 1.
    assert collect_column(offers_df, "forecast")[:10] == [10] * 3 + [15] * 5 + [10] * 2
