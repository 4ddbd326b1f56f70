"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from hirelens.operators import cleaning, funnel
from hirelens.plans import (
    audits,
    cards,
    conversion,
    exports,
    interviews,
    sourcing,
    speed,
)
from hirelens.sources.store import Store


@pytest.fixture
def plan_of(as_on_a_cluster, capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        audits.store_integrity,
        audits.panel_scorecard_status,
        conversion.funnel_cube,
        conversion.cohort_funnel,
        conversion.kpi_history,
        speed.time_to_hire,
        speed.role_bottlenecks,
        interviews.interviewer_calibration,
        sourcing.market_band_supply,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cartesian_product_broadcast_or_python_udf(
    spark, awkward_dir, plan_of, job
):
    assert not re.search("Cartesian|Broadcast|Python", plan_of(job(spark, awkward_dir)))


def test_funnel_reads_two_columns_in_one_scan(spark, awkward_dir, plan_of):
    assert get_scanned_columns(
        plan_of(conversion.funnel_metrics(spark, awkward_dir))
    ) == [["candidate_id", "stage_name"]]


def test_weekly_distinct_counts_avoid_expand(spark, awkward_dir, plan_of):
    plan = plan_of(funnel.weekly_metrics(Store(spark, awkward_dir).events))
    assert count_plan_operators(plan, "Expand") == 0 and plan.count("RLIKE") == 1


def test_hires_by_role_pushes_down_stage_filter(spark, awkward_dir, plan_of):
    assert "EqualTo(stage_name,Hired)" in plan_of(
        audits.hires_by_role(spark, awkward_dir)
    )


def test_cards_prune_unused_columns(spark, awkward_dir, plan_of):
    assert get_scanned_columns(
        plan_of(cards.check_missing_owner(spark, awkward_dir))
    ) == [["owner"]]
    assert get_scanned_columns(plan_of(cards.kpi_hired(spark, awkward_dir))) == [
        ["candidate_id", "stage_name"]
    ]


def test_partial_deduplication_runs_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(cleaning.clean_candidates(Store(spark, awkward_dir).candidates))
    assert (
        "row_number(), 1, Partial" in plan
        and count_plan_operators(plan, "Exchange") == 1
    )


def test_foreign_keys_are_checked_without_a_join(spark, awkward_dir, plan_of):
    assert "Join" not in plan_of(audits.foreign_key_violations(spark, awkward_dir))


@pytest.mark.parametrize(
    "card",
    [
        cards.kpi_offers,
        cards.kpi_hired,
        cards.kpi_rejected,
        cards.kpi_withdrawn,
        cards.kpi_offer_acceptance_rate,
        cards.kpi_stale_candidates_gt_7d,
        cards.kpi_panel_candidates,
        cards.kpi_scorecard_completion_rate,
    ],
    ids=lambda card: card.__name__,
)
def test_card_pushes_down_stage_filter(spark, awkward_dir, plan_of, card):
    assert re.search(
        r"PushedFilters: .*(EqualTo|In)\(stage_name,", plan_of(card(spark, awkward_dir))
    )


def test_report_refresh_scans_events_three_times(
    spark, awkward_dir, plan_of, monkeypatch
):
    plans = []

    def with_plan_capture(write_fn):
        return lambda df, *args: (plans.append(plan_of(df)), write_fn(df, *args))[1]

    for name in ("materialize", "publish_csv"):
        monkeypatch.setattr(exports, name, with_plan_capture(getattr(exports, name)))
    exports.report_refresh(spark, awkward_dir)
    assert len(plans) == 8 and "".join(plans).count("stage_events.parquet") == 3
