"""Tests for the business rules of the funnel, aging, KPI and hygiene reports, using minimal inputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hirelens.operators import (
    aging,
    counts,
    events,
    funnel,
    hygiene,
    journeys,
    kpis,
    trends,
    workload,
)
from hirelens.plans import cards, conversion, exports
from hirelens.schemas import CANDIDATES, JOB_ROLES, SCORECARDS
from hirelens.stages import StageModel, Step
from tests.rows import collect_column, create_events_df, create_table_df, collect_tuples


def compute_kpis(spark, events_df, scorecards=(), roles=()) -> dict:
    tables = (
        create_table_df(spark, JOB_ROLES, *roles),
        create_table_df(spark, CANDIDATES),
        events_df,
        create_table_df(spark, SCORECARDS, *scorecards),
    )
    return dict(kpis.kpi_summary(*tables).collect())


def run_hygiene_checks(spark, events_df, scorecards=(), candidates=()) -> dict:
    tables = (
        create_table_df(spark, CANDIDATES, *candidates),
        events_df,
        create_table_df(spark, SCORECARDS, *scorecards),
    )
    return dict(hygiene.data_hygiene_report(*tables).collect())


def test_funnel_counts_steps_independently_so_rates_can_exceed_one(spark):
    row = funnel.funnel_metrics(
        create_events_df(spark, (1, "Sourced"), (1, "Contacted"), (2, "Contacted"))
    ).first()
    assert (
        row.sourced_to_contacted,
        row.contacted_to_screen,
        row.screen_to_interview,
    ) == (2.0, 0.0, None)


def test_both_interview_stages_count_once_overall_and_once_per_week(spark):
    events_df = create_events_df(
        spark,
        (1, "Hiring Manager", "2025-12-31"),
        (1, "Hiring Manager", "2026-01-01"),
        (1, "Panel", "2026-01-04"),
    )
    assert funnel.funnel_metrics(events_df).first().n_interview == 1
    assert collect_tuples(
        funnel.weekly_metrics(events_df), "year_week", "interview"
    ) == [("2025-52", 1), ("2026-00", 1)]


def test_kpi_counts_only_invalid_stage_sentinel_while_hygiene_counts_all_unknown_labels(
    spark,
):
    events_df = create_events_df(
        spark, (1, "InvalidStage"), (1, "Onsite"), (1, " Panel ")
    )
    assert compute_kpis(spark, events_df)["invalid_stage_events"] == 1
    assert run_hygiene_checks(spark, events_df)["invalid_stage_labels"] == 3


def test_interval_is_stale_only_when_closed_and_over_threshold(spark):
    events_df = create_events_df(
        spark,
        (1, "Panel", "2025-01-01", "2025-01-08"),
        (2, "Panel", "2025-01-01", "2025-01-08T00:00:01"),
        (3, "Panel", "2025-01-01", ""),
        (4, "Hired", "2025-01-01", "2025-02-01"),
    )
    assert collect_tuples(
        aging.stale_intervals(events_df), "candidate_id", "duration_days"
    ) == [(2, 7.0)]
    assert compute_kpis(spark, events_df)["stale_candidates_gt_7d"] == 1
    assert collect_tuples(
        aging.open_stay_aging(events_df, date(2025, 1, 11)),
        "candidate_id",
        "days_waiting",
    ) == [(3, 10.0)]


def test_non_positive_durations_count_in_mean_and_as_date_issues(spark):
    events_df = create_events_df(
        spark, *((1, "Offer", "2025-01-02", f"2025-01-0{day}") for day in (1, 2, 6))
    )
    assert collect_tuples(aging.stage_metrics(events_df)) == [
        ("Offer", 3, 1.0, -1.0, 4.0)
    ]
    assert (
        run_hygiene_checks(spark, events_df)["stage_date_issues_exited_le_entered"] == 2
    )
    assert collect_column(
        aging.stage_intervals(events_df, positive_only=True), "duration_days"
    ) == [4.0]


def test_counts_unparseable_timestamps_but_not_missing_ones(spark):
    events_df = create_events_df(
        spark, (1, "Offer", "tbd", "2025-01-03"), (2, "Offer", "", "2025-01-03")
    )
    assert collect_tuples(aging.stage_metrics(events_df)) == [
        ("Offer", 1, None, None, None)
    ]
    assert collect_tuples(funnel.weekly_metrics(events_df), "year_week", "offer") == [
        (None, 1)
    ]


def test_stage_metrics_accepts_timestamp_and_string_columns(spark):
    events_df = create_events_df(
        spark,
        (1, "Panel", "2026-03-08T02:30:00", "2026-03-19T02:30:00"),
        (2, "Panel", "2026-03-08"),
    )
    typed_df = events_df.withColumns(
        {
            name: col(name).cast("timestamp_ntz")
            for name in events_df.columns
            if "_at" in name
        }
    )
    assert (
        collect_tuples(aging.stage_metrics(typed_df))
        == collect_tuples(aging.stage_metrics(events_df))
        == [("Panel", 1, 11.0, 11.0, 11.0)]
    )


def test_stage_aging_lists_averages_then_stale_intervals_by_stage_and_descending_duration(
    spark,
):
    events_df = create_events_df(
        spark,
        (41, "Panel", "2025-01-01", "2025-01-09"),
        (42, "Panel", "2025-01-01", "2025-01-11T03:00:00"),
        (43, "Contacted", "2025-01-01", "2025-01-10"),
    )
    assert collect_column(aging.stale_intervals(events_df), "candidate_id") == [
        43,
        42,
        41,
    ]
    assert collect_tuples(aging.stage_aging(events_df)) == [
        ("STAGE_AVG", "Contacted", 1, 9.0, 9.0, 9.0),
        ("STAGE_AVG", "Panel", 2, 9.06, 8.0, 10.13),
        ("STALE", "Contacted", 43, 9.0, None, None),
        ("STALE", "Panel", 42, 10.13, None, None),
        ("STALE", "Panel", 41, 8.0, None, None),
    ]


def test_offer_acceptance_rate_matches_offer_to_hired_rate(spark):
    events_df = create_events_df(
        spark, (0, "Hired"), *((candidate_id, "Offer") for candidate_id in range(16))
    )
    assert compute_kpis(spark, events_df)["offer_acceptance_rate"] == 0.063
    assert funnel.funnel_metrics(events_df).first().offer_to_hired == 0.063


def test_any_scorecard_row_counts_toward_panel_completion(spark):
    events_df = create_events_df(spark, (1, "Panel"), (2, "Panel"))
    scorecards = [{"candidate_id": 1}, {"candidate_id": 3}]
    assert (
        compute_kpis(spark, events_df, scorecards)["scorecard_completion_rate"] == 0.5
    )
    assert (
        run_hygiene_checks(spark, events_df, scorecards)["panel_without_scorecard"] == 1
    )


def test_long_format_reports_return_all_rows_in_order_without_events(spark):
    actual = compute_kpis(
        spark,
        create_events_df(spark),
        roles=[{"status": "Open", "headcount": 3}, {"status": "open"}],
    )
    assert tuple(actual) == kpis.KPI_NAMES
    assert list(actual.values()) == [1, 0, 0, 0, 0, 0, None, 0, 0, 0, None]
    assert list(run_hygiene_checks(spark, create_events_df(spark)).items()) == [
        (name, 0) for name in hygiene.CHECK_NAMES
    ]


def test_each_card_matches_its_row_in_full_report(spark, awkward_dir):
    for prefix, report in (
        ("kpi_", exports.kpi_summary),
        ("check_", exports.data_hygiene_report),
    ):
        for row in report(spark, awkward_dir).collect():
            assert getattr(cards, prefix + row[0])(spark, awkward_dir).collect() == [
                row
            ]


def test_hygiene_report_rejects_unknown_check_name(spark):
    with pytest.raises(ValueError, match="unknown check_name: typo"):
        hygiene.data_hygiene_report(
            create_table_df(spark, CANDIDATES),
            create_events_df(spark),
            create_table_df(spark, SCORECARDS),
            ["typo"],
        )


def test_counts_and_funnels_are_sorted_descending(spark):
    candidates_df = create_table_df(
        spark,
        CANDIDATES,
        *({"target_role": role} for role in ("A", "B", "B", None, None, None)),
    )
    events_df = create_events_df(
        spark, (1, "Hired"), (2, "Sourced"), (4, "Hired"), (4, "Hired"), (99, "Hired")
    )
    assert collect_tuples(counts.candidates_by_role(candidates_df)) == [
        (None, 3),
        ("B", 2),
        ("A", 1),
    ]
    assert collect_tuples(counts.events_by_stage(events_df)) == [
        ("Hired", 4),
        ("Sourced", 1),
    ]
    assert collect_tuples(counts.hires_by_role(events_df, candidates_df)) == [
        (None, 2),
        ("A", 1),
    ]
    assert collect_tuples(
        funnel.role_funnel_metrics(events_df, candidates_df), "target_role", "n_sourced"
    ) == [("B", 1), ("A", 0)]


def test_funnel_can_be_grouped_by_any_candidate_column(spark, awkward_dir):
    by_role_df = conversion.funnel_by(spark, awkward_dir, "target_role")
    assert (
        by_role_df.collect()
        == exports.role_funnel_metrics(spark, awkward_dir).collect()
    )
    assert "Agency" in collect_column(
        conversion.funnel_by(spark, awkward_dir), "source_channel"
    )


def test_latest_event_prefers_unparseable_timestamp_and_breaks_ties_by_highest_id(
    spark,
):
    candidates_df = create_table_df(spark, CANDIDATES, *[{"current_stage": "Kept"}] * 3)
    events_df = create_events_df(
        spark,
        (1, "Offer", "2025-01-01"),
        (1, "Panel", "2025-01-01"),
        (2, "Onsite", "tbd"),
        (2, "Hired", "9999-01-01"),
    )
    synced_df = events.sync_current_stage(candidates_df, events_df).orderBy(
        "candidate_id"
    )
    assert collect_column(synced_df, "current_stage") == ["Panel", "Onsite", "Kept"]


def test_ordered_funnel_accepts_equal_timestamps_and_stage_reentry(spark):
    events_df = create_events_df(
        spark,
        (1, "Contacted", "2025-01-01"),
        (1, "Sourced", "2025-01-01"),
        (2, "Contacted", "1969-12-31"),
        (2, "Sourced", "2025-01-01"),
        (2, "Contacted", "2025-06-01"),
        (3, "Contacted", "2024-12-31T23:59:59"),
        (3, "Sourced", "2025-01-01"),
    )
    first_steps = collect_tuples(journeys.ordered_funnel(events_df))[:3]
    assert first_steps == [
        (1, "sourced", 3, 3),
        (2, "contacted", 3, 2),
        (3, "screen", 0, 0),
    ]


def test_mistyped_year_extends_time_series_without_gaps(spark):
    events_df = create_events_df(
        spark, (1, "Panel", "1925-01-01T12:00:00"), (1, "Panel", "2025-01-01")
    )
    occupancy_df = workload.daily_stage_occupancy(events_df, date(2025, 1, 2)).filter(
        "stage_name = 'Panel'"
    )
    assert tuple(
        occupancy_df.agg(count("*"), F.sum("n_candidates"), F.sum("n_stale")).first()
    ) == (36_527, 36_526, 36_519)
    applications = (
        {"target_role": "A", "applied_at": day} for day in ("1925-01-05", "2025-01-06")
    )
    assert (
        trends.weekly_application_trend(
            create_table_df(spark, CANDIDATES, *applications)
        ).count()
        == 5_219
    )


def test_reports_support_custom_stage_model(spark):
    steps = (
        Step("lead", ("Lead",)),
        Step("talk", ("Call", "Visit")),
        Step("won", ("Signed",)),
    )
    stages = StageModel(
        active=("Lead", "Call", "Visit"),
        hired="Signed",
        funnel=steps,
        stale_after_days=1,
    )
    events_df = create_events_df(
        spark,
        (1, "Lead"),
        (2, "Lead"),
        (1, "Visit", "2025-01-01", "2025-01-03"),
        (1, "Signed"),
    )
    assert collect_tuples(
        funnel.funnel_metrics(events_df, stages), "lead_to_talk", "talk_to_won"
    ) == [(0.5, 1.0)]
    assert collect_column(aging.stale_intervals(events_df, stages), "stage_name") == [
        "Visit"
    ]
