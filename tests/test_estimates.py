"""Compare solver and sketch results, which have no SQL equivalent, against direct computations."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy
import pytest
from pyspark.sql.functions import col, when

from hirelens.operators import outlook, sketches
from hirelens.plain_sql import load_sql
from hirelens.plans import conversion, interviews, sourcing, summaries
from hirelens.schemas import CANDIDATES, MARKET_MAP
from hirelens.stages import STAGES
from tests.compare import sql_rows
from tests.rows import create_events_df, create_table_df, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)


def test_hire_probabilities_match_markov_chain_limit(spark, folder):
    history_sql = f"""
        SELECT target_role, list(stage_name ORDER BY entered, event_id)
        FROM ({load_sql("timed_events")}) JOIN ({load_sql("normalized_candidates")}) USING (candidate_id)
        WHERE entered IS NOT NULL AND step IS NOT NULL GROUP BY candidate_id, target_role"""
    stage_index = STAGES.valid.index
    n_stages = len(STAGES.valid)
    transition_counts = defaultdict(lambda: numpy.zeros((n_stages, n_stages)))
    active_counts = Counter()
    for role, stages in sql_rows(history_sql, folder):
        active_counts.update(
            {
                (role, stage): stage == stages[-1]
                for stage in stages
                if stage in STAGES.active
            }
        )
        for from_stage, to_stage in pairwise(stages):
            transition_counts[role][stage_index(from_stage), stage_index(to_stage)] += (
                from_stage in STAGES.active
            )

    actual = {
        row[:2]: row[2:] for row in conversion.expected_hires(spark, folder).collect()
    }
    assert actual.keys() == active_counts.keys()
    for (role, stage), values in actual.items():
        transitions = transition_counts[role] + numpy.diag(
            transition_counts[role].sum(axis=1) == 0
        )
        limit_matrix = numpy.linalg.matrix_power(
            transitions / transitions.sum(axis=1, keepdims=True), 1 << 14
        )
        hire_prob = limit_matrix[stage_index(stage), stage_index(STAGES.hired)]
        n_active = int(active_counts[role, stage])
        assert values == pytest.approx(
            (hire_prob, n_active, n_active * hire_prob), abs=1e-9
        )


def test_stages_in_closed_cycle_have_zero_hire_probability(spark):
    histories = {1: ("Sourced", "Panel", "Offer", "Panel"), 2: ("Sourced", "Hired")}
    events_df = create_events_df(
        spark,
        *((key, stage, "2025-01-01") for key in histories for stage in histories[key]),
    )
    result_df = outlook.expected_hires(
        events_df, create_table_df(spark, CANDIDATES, {}, {})
    )
    assert dict(collect_tuples(result_df, "stage_name", "hire_chance")) == {
        "Sourced": 0.5,
        "Panel": 0.0,
        "Offer": 0.0,
    }


def test_adjusted_scores_match_ridge_regression_solution(spark, folder):
    rows = sql_rows(
        "SELECT candidate_id, interviewer_name, score FROM scorecards WHERE score BETWEEN 1 AND 5",
        folder,
    )
    scores = [
        (candidate, name.strip(), score)
        for candidate, name, score in rows
        if name and name.strip()
    ]
    effect_index = {
        entity: i
        for i, entity in enumerate({entity for row in scores for entity in row[:2]})
    }
    mean = sum(score for *_, score in scores) / max(1, len(scores))
    normal_matrix = 5.0 * numpy.eye(len(effect_index))
    rhs = numpy.zeros(len(effect_index))
    scores_by_candidate = defaultdict(list)
    for candidate, name, score in scores:
        indices = [effect_index[candidate], effect_index[name]]
        normal_matrix[numpy.ix_(indices, indices)] += 1
        rhs[indices] += score - mean
        scores_by_candidate[candidate].append(score)
    effects = numpy.linalg.solve(normal_matrix, rhs)

    actual = {
        row[0]: row[1:]
        for row in interviews.leniency_adjusted_scores(spark, folder).collect()
    }
    assert actual.keys() == scores_by_candidate.keys()
    for candidate, candidate_scores in scores_by_candidate.items():
        expected = (
            len(candidate_scores),
            numpy.mean(candidate_scores),
            mean + effects[effect_index[candidate]],
        )
        assert actual[candidate] == pytest.approx(expected, abs=1e-8)


def test_lookalikes_meet_jaccard_threshold_with_high_recall(spark, folder):
    skill_rows = sql_rows(
        f"SELECT candidate_id, list(skill) FROM ({load_sql('held_skills')}) GROUP BY ALL",
        folder,
    )
    skills = {candidate: set(names) for candidate, names in skill_rows}
    hire_rows = sql_rows(
        "SELECT candidate_id FROM stage_events WHERE stage_name = 'Hired'", folder
    )
    hired_ids = skills.keys() & {candidate for (candidate,) in hire_rows}

    def jaccard(left_id: int, right_id: int) -> float:
        return len(skills[left_id] & skills[right_id]) / len(
            skills[left_id] | skills[right_id]
        )

    max_similarity = {
        candidate: max((jaccard(candidate, hire) for hire in hired_ids), default=0)
        for candidate in skills.keys() - hired_ids
    }
    actual = sourcing.hired_lookalikes(spark, folder).collect()
    assert all(
        candidate in max_similarity
        and hire in hired_ids
        and 0.6 <= score == jaccard(candidate, hire)
        for candidate, hire, score in actual
    )
    matched_ids = {row.candidate_id for row in actual}
    assert (
        len(actual)
        == len(matched_ids)
        >= 0.99 * sum(score >= 0.6 for score in max_similarity.values())
    )
    assert matched_ids >= {
        candidate for candidate, score in max_similarity.items() if score == 1
    }


def test_approx_reach_is_close_to_exact_distinct_count(spark, folder):
    exact_sql = f"""
        SELECT stage_name, grain, coalesce(left(entered_stage_at, width), 'all'), count(*), count(DISTINCT candidate_id)
        FROM ({load_sql("timed_events")}),
            (VALUES ('day', 10), ('month', 7), ('year', 4), ('all', NULL)) AS grains (grain, width)
        WHERE entered IS NOT NULL AND step IS NOT NULL GROUP BY ALL"""
    actual = sorted(collect_tuples(summaries.approx_reach_rollup(spark, folder)))
    for row, expected in zip(actual, sorted(sql_rows(exact_sql, folder)), strict=True):
        assert row[:4] == expected[:4] and row[4] == pytest.approx(
            expected[4], rel=0.03, abs=1
        )


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    exact_sql = f"""
        SELECT stage_name, date_trunc('month', entered)::DATE, list(seconds / 86400 ORDER BY seconds)
        FROM ({load_sql("finished_stays")}) WHERE seconds IS NOT NULL AND active_no IS NOT NULL GROUP BY ALL"""
    actual = sorted(collect_tuples(summaries.approx_stay_percentiles(spark, folder)))
    for row, (*group_key, durations) in zip(
        actual, sorted(sql_rows(exact_sql, folder)), strict=True
    ):
        assert row[:3] == (*group_key, len(durations))
        for quantile, value in zip(sketches.MONTHLY_PERCENTILES.values(), row[3:]):
            min_rank = math.floor((quantile - 0.002) * len(durations))
            max_rank = math.ceil((quantile + 0.002) * len(durations))
            assert (
                durations[max(0, min_rank - 1)]
                <= value
                <= durations[min(max_rank, len(durations) - 1)]
            )


def test_feeder_employers_match_frequent_employers_within_error_bound(spark, folder):
    companies = [
        name.strip().lower()
        for (name,) in sql_rows("SELECT current_company FROM candidates", folder)
        if name
    ]
    counts = Counter(filter(None, companies))
    market_map_companies = {
        name.strip().lower()
        for (name,) in sql_rows("SELECT company FROM market_map", folder)
        if name
    }
    actual = summaries.approx_feeder_employers(spark, folder).collect()
    error_bound = 0.001 * counts.total()
    assert {row.company for row in actual} >= {
        name for name, count in counts.items() if count >= 2 * error_bound
    }
    for company, estimate, in_market_map in actual:
        assert counts[company] >= error_bound >= abs(
            estimate - counts[company]
        ) and in_market_map == (company in market_map_companies)


def test_feeder_employers_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    employer = (
        when(row_id % 500 == 0, "steady")
        .when(row_id < 1_100, "early")
        .when(row_id % 1_100 == 1, "too rare")
    )
    candidates_df = spark.range(500_000).select(
        employer.otherwise(row_id.cast("string")).alias("current_company")
    )
    result_df = sketches.approx_feeder_employers(
        candidates_df, create_table_df(spark, MARKET_MAP)
    )
    estimates = dict(collect_tuples(result_df, "company", "approx_candidates"))
    assert estimates == pytest.approx({"steady": 1_000, "early": 1_097}, abs=250)
