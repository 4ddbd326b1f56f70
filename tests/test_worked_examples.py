"""Tiny inputs whose results were worked out by hand: ties, inclusive ends, nulls and unknown candidates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from hirelens.plans import (
    audits,
    cleanup,
    conversion,
    feeds,
    interviews,
    loading,
    sourcing,
    speed,
)
from tests.rows import make_change_message, make_stage_event, write_store


def january_timestamp(number: int, time: str = "") -> str:
    """A day of January 2025."""
    return f"2025-01-{number:02d}{time and 'T'}{time}"


def score(
    candidate_id: int,
    interviewer: str | None,
    competency: str | None,
    value: int | None,
    **others,
) -> dict:
    return dict(
        others,
        candidate_id=candidate_id,
        interviewer_name=interviewer,
        competency=competency,
        score=value,
    )


def make_salary_band(
    low: int | None, high: int, company: str | None = "Acme", location: str = "Oslo"
) -> dict:
    return {
        "company": company,
        "location": location,
        "est_comp_low": low,
        "est_comp_high": high,
    }


def make_candidate_expectation(
    pay: int | None, company: str | None = " ACME", location: str = "oslo\t"
) -> dict:
    return {
        "compensation_expectation": pay,
        "current_company": company,
        "location": location,
    }


def make_raw_records(table_name: str, header: str, *lines: str) -> list[dict]:
    return [
        dict(
            table_name=table_name,
            file_name="a.csv",
            header_line=header,
            record_line=line,
        )
        for line in lines
    ]


def april_datetime(number: int) -> datetime:
    return datetime(2026, 4, number, tzinfo=UTC)


# Each job with its tables and all the rows that it must return. Keys that a row does not name count from 1.
EXAMPLES = {
    conversion.reach_flags: (
        {
            "stage_events": [
                make_stage_event(1, "Hired"),
                make_stage_event(1, "Rejected"),
                make_stage_event(1, "Panel"),
                make_stage_event(1, "Panel"),
                make_stage_event(9, "offer"),
            ]
        },
        [(1, 0, 0, 0, 1, 0, 1, 1, 0), (9, 0, 0, 0, 0, 0, 0, 0, 0)],
    ),
    audits.missing_prerequisites: (
        {
            "stage_events": [
                *(make_stage_event(1, label) for label in ("Hired", "Panel")),
                make_stage_event(2, "Contacted", january_timestamp(1)),
                make_stage_event(2, "Sourced", january_timestamp(9)),
            ]
        },
        [(1, "hired", "offer"), (1, "interview", "screen")],
    ),
    conversion.funnel_cube: (
        {
            "candidates": [
                {"target_role": " A", "location": "X"},
                {"target_role": "A", "location": "X "},
            ],
            "stage_events": [
                make_stage_event(1, "Hired"),
                make_stage_event(1, "Hired"),
                make_stage_event(9, "Offer"),
            ],
        },
        [
            (role, channel, location, 2, 0, 0, 0, 0, 0, 1, 0.5)
            for role in ("A", None)
            for channel in ("", None)
            for location in ("X", None)
        ],
    ),
    conversion.drop_off_by_channel: (
        {
            "candidates": [{"source_channel": "Fair "}, {"source_channel": "Fair"}, {}],
            "stage_events": [
                *(
                    make_stage_event(1, label)
                    for label in ("Panel", "Sourced", "Rejected", "Withdrawn")
                ),
                *(
                    make_stage_event(2, label)
                    for label in ("Panel", "Withdrawn", "Hired")
                ),
                make_stage_event(9, "Offer"),
            ],
        },
        [("Fair", "Panel", 2, 1, 1, 0, 0), ("", None, 1, 0, 0, 0, 1)],
    ),
    conversion.cohort_funnel: (
        {
            "candidates": [
                {"applied_at": january_timestamp(2)},
                {"applied_at": january_timestamp(31)},
                {"applied_at": "tbd"},
            ],
            "stage_events": [
                make_stage_event(1, "Recruiter Screen", january_timestamp(2)),
                make_stage_event(1, "Panel", january_timestamp(16)),
                make_stage_event(1, "Offer", january_timestamp(16, "00:00:01")),
                make_stage_event(1, "Hired", january_timestamp(1)),
            ],
        },
        [
            (date(2025, 1, 1), horizon, 2, 1, 1, int(horizon > 14), 0)
            for horizon in (14, 30, 60, 90)
        ],
    ),
    conversion.stage_transitions: (
        {
            "stage_events": [
                make_stage_event(1, "Panel", january_timestamp(3)),
                make_stage_event(1, "Offer", january_timestamp(3)),
                make_stage_event(1, "Panel", january_timestamp(1)),
                make_stage_event(1, "Onsite", january_timestamp(2)),
                make_stage_event(1, "Hired", "tbd"),
            ]
        },
        [("Panel", "Panel", 1, 0.5, 2), ("Panel", "Offer", 1, 0.5, 0)],
    ),
    conversion.stage_paths: (
        {
            "stage_events": [
                make_stage_event(1, "Sourced", january_timestamp(1)),
                make_stage_event(1, "Panel", january_timestamp(1)),
                make_stage_event(1, "Offer", january_timestamp(4)),
                make_stage_event(1, "Panel", january_timestamp(9)),
                make_stage_event(2, "Hired", january_timestamp(5)),
            ]
        },
        [("Sourced > Panel > Offer", 1, 3), ("Hired", 1, 0)],
    ),
    speed.stage_survival: (
        {
            "stage_events": [
                make_stage_event(
                    1, "Panel", january_timestamp(1), january_timestamp(2, "23:59:59")
                ),
                make_stage_event(2, "Panel", "2026-03-29", "2026-04-01"),
                make_stage_event(3, "Panel", "2026-03-31", ""),
                make_stage_event(4, "Panel", "2026-03-29", "2026-04-02"),
                make_stage_event(
                    5, "Panel", january_timestamp(2), january_timestamp(1)
                ),
                make_stage_event(6, "Panel", january_timestamp(2), "tbd"),
                make_stage_event(7, "Panel", "2026-04-01", "2026-04-01"),
            ]
        },
        [("Panel", 1, 4, 1, 0.75), ("Panel", 3, 2, 1, 0.375)],
    ),
    speed.owner_bottlenecks: (
        {
            "stage_events": [
                make_stage_event(
                    1, "Panel", january_timestamp(1), january_timestamp(9), owner=" Ivo"
                ),
                make_stage_event(
                    2, "Panel", january_timestamp(1), january_timestamp(10), owner="Zo"
                ),
                make_stage_event(
                    3, "Panel", january_timestamp(1), january_timestamp(8)
                ),
                make_stage_event(
                    4, "Offer", january_timestamp(1), january_timestamp(1), owner="Zo"
                ),
                make_stage_event(
                    5, "Offer", january_timestamp(2), january_timestamp(1), owner="Zo"
                ),
            ]
        },
        [
            ("Panel", "Ivo", 1, 1, 8, 1, 1),
            ("Panel", "Zo", 1, 1, 9, 1.125, 1),
            ("Panel", "", 1, 0, 7, 0.875, 3),
            ("Offer", "Zo", 1, 0, 0, None, 1),
        ],
    ),
    speed.role_bottlenecks: (
        {
            "candidates": [
                {"target_role": "A "},
                {"target_role": "B"},
                {"target_role": " "},
            ],
            "stage_events": [
                make_stage_event(
                    1, "Offer", january_timestamp(1), january_timestamp(3)
                ),
                *(
                    make_stage_event(
                        1, "Panel", january_timestamp(1), january_timestamp(last)
                    )
                    for last in (2, 3, 4)
                ),
                *(
                    make_stage_event(
                        candidate_id,
                        "Offer",
                        january_timestamp(1),
                        january_timestamp(1),
                    )
                    for candidate_id in (2, 3, 9)
                ),
            ],
        },
        [("A", "Panel", 3, 2, 0.75), ("B", "Offer", 1, 0, None)],
    ),
    speed.owner_peak_load: (
        {
            "stage_events": [
                *(
                    make_stage_event(
                        1,
                        "Panel",
                        january_timestamp(first),
                        january_timestamp(last),
                        owner="Zo ",
                    )
                    for first, last in ((1, 3), (3, 5), (6, 7))
                ),
                make_stage_event(2, "Offer", january_timestamp(4), owner="Zo"),
                make_stage_event(
                    3, "Offer", january_timestamp(4), january_timestamp(4), owner="Zo"
                ),
                make_stage_event(4, "Offer", january_timestamp(4)),
            ]
        },
        [("Zo", 4, 2, datetime(2025, 1, 4))],
    ),
    speed.time_to_hire: (
        {
            "candidates": [{"applied_at": january_timestamp(5), "target_role": "A"}]
            * 3,
            "stage_events": [
                make_stage_event(n, "Hired", january_timestamp(when))
                for n, when in ((1, 5), (2, 4), (2, 15), (2, 20), (3, 1))
            ],
        },
        [("A", "", 2, 5, 5, 9)],
    ),
    speed.opening_time_to_fill: (
        {
            "job_roles": [
                {"role_name": "A", "open_date": opened}
                for opened in (
                    january_timestamp(5),
                    january_timestamp(5),
                    january_timestamp(9),
                    "tbd",
                )
            ],
            "candidates": [
                {"target_role": " A", "applied_at": january_timestamp(applied)}
                for applied in (5, 8, 4)
            ],
            "stage_events": [
                make_stage_event(1, "Hired", january_timestamp(7, "12:00:00")),
                make_stage_event(2, "Hired", january_timestamp(6)),
                make_stage_event(3, "Hired", january_timestamp(6)),
            ],
        },
        [(1, 0, 0, None), (2, 2, 1, 2.5), (3, 0, 0, None), (4, 0, 0, None)],
    ),
    speed.role_fill_status: (
        {
            "job_roles": [
                {
                    "role_name": "A",
                    "headcount": 1,
                    "status": "Open",
                    "target_close_date": "2026-03-31",
                },
                {
                    "role_name": "A ",
                    "headcount": -1,
                    "status": "Open",
                    "target_close_date": "2026-04-01",
                },
                {
                    "role_name": "B",
                    "status": "open",
                    "target_close_date": january_timestamp(1),
                },
            ],
            "candidates": [{"target_role": role} for role in ("A", "A", "C", None)],
            "stage_events": [
                make_stage_event(1, "Hired"),
                make_stage_event(1, "Hired"),
                make_stage_event(2, "Hired"),
            ],
        },
        [
            ("A", 2, 1, 2, 1, 2, 2, 2),
            ("B", 1, 0, 0, 0, 0, 0, None),
            ("C", 0, 0, 0, 0, 1, 0, None),
        ],
    ),
    interviews.candidate_score_summary: (
        {
            "scorecards": [
                *(score(9, "Ivo", "Teamwork", value) for value in (5, 2, 7)),
                score(9, "Ivo ", "Craft", 1),
                score(9, "Zo", "Craft", 3),
                score(9, None, "Clarity", 1),
            ]
        },
        [(9, 2, 3, 2, 1, 3, "Craft")],
    ),
    interviews.partial_scorecards: (
        {
            "scorecards": [
                *(
                    score(1, "Ivo", name, 3)
                    for name in (
                        "Craft",
                        "Reasoning",
                        "Teamwork",
                        "Delivery",
                        " Clarity",
                    )
                ),
                *(
                    score(1, None, name, 3)
                    for name in ("Craft", "Craft", "Teamwork", "clarity")
                ),
                score(1, " ", "Delivery", 0),
            ]
        },
        [(1, "", 3, "Reasoning,Delivery,Clarity")],
    ),
    interviews.interviewer_calibration: (
        {
            "scorecards": [
                *(
                    score(1, name, "Craft", value)
                    for name, value in (("Al", 1), ("Al", 5), ("Bo", 4), ("Cy", 1))
                ),
                score(2, "Bo", "Craft", 2),
                score(2, "Di", "Clarity", 2),
            ]
        },
        [
            ("Al", 1, 1, 5, 2.5, 0),
            ("Bo", 2, 1, 4, 3, 1),
            ("Cy", 1, 1, 1, 4.5, 0),
            ("Di", 1, 0, None, None, None),
        ],
    ),
    interviews.scorecard_turnaround: (
        {
            "stage_events": [
                make_stage_event(1, "Panel", january_timestamp(2)),
                make_stage_event(1, "Panel", january_timestamp(5)),
            ],
            "scorecards": [
                *(
                    score(
                        1,
                        "Al",
                        None,
                        3,
                        interview_stage="Panel",
                        submitted_at=january_timestamp(n),
                    )
                    for n in (1, 4, 4, 5)
                ),
                score(1, None, None, 3, submitted_at=january_timestamp(9)),
                score(1, "Bo", None, 3, interview_stage="Panel", submitted_at="tbd"),
            ],
        },
        [("Al", 3, 1, 24, 48), ("", 1, 1, None, None)],
    ),
    interviews.role_shortlist: (
        {
            "candidates": [{"target_role": "A"}] * 14,
            "stage_events": [
                make_stage_event(1, "Withdrawn"),
                make_stage_event(2, "Rejected"),
            ],
            "scorecards": [
                *(score(n, "Al", "Craft", 4) for n in [*range(1, 14)] * 5 + [13]),
                *(score(14, "Al", "Craft", value) for value in (5, 5, 5, 5, 6)),
            ],
        },
        [("A", 1, 13, 6, 4), *(("A", n, n, 5, 4) for n in range(2, 11))],
    ),
    sourcing.pay_vs_market: (
        {
            "market_map": [
                make_salary_band(80, 100),
                make_salary_band(90, 120),
                make_salary_band(500, 10),
                make_salary_band(0, 900),
                make_salary_band(1, 2, company=None),
            ],
            "candidates": [
                make_candidate_expectation(79),
                make_candidate_expectation(80),
                make_candidate_expectation(120),
                make_candidate_expectation(121),
                make_candidate_expectation(0),
                make_candidate_expectation(99, company=None),
            ],
        },
        [
            (1, 79, 80, 120, "below", 0.79),
            (2, 80, 80, 120, "within", 0.8),
            (3, 120, 80, 120, "within", 1.2),
            (4, 121, 80, 120, "above", 1.21),
        ],
    ),
    sourcing.market_band_supply: (
        {
            "market_map": [
                make_salary_band(80, 100),
                make_salary_band(80, 100, company=None),
                make_salary_band(5, 5, location="Rome"),
                make_salary_band(None, 9),
            ],
            "candidates": [
                make_candidate_expectation(pay)
                for pay in (79, 80, 100, 100, 101, -1, None)
            ],
        },
        [("oslo", 80, 100, 1, 3, 1), ("rome", 5, 5, 0, 0, 0)],
    ),
    sourcing.top_skills_by_role: (
        {
            "candidates": [
                {"target_role": "A", "skills_text": "Z, z,,"},
                {"target_role": " A", "skills_text": "z,j,i,h,g,f,e,d,c,b,a"},
                {"skills_text": "a"},
            ],
            "stage_events": [
                make_stage_event(1, "Hired"),
                make_stage_event(1, "Hired"),
            ],
        },
        [
            ("A", 1, "z", 2, 1),
            *(
                ("A", place, skill, 1, 0)
                for place, skill in enumerate("abcdefghi", start=2)
            ),
        ],
    ),
    audits.history_anomalies: (
        {
            "stage_events": [
                make_stage_event(
                    9, "Panel", january_timestamp(1), january_timestamp(4)
                ),
                make_stage_event(
                    9, "Panel", january_timestamp(1, "00:00:00"), january_timestamp(2)
                ),
                make_stage_event(
                    9, "Sourced", january_timestamp(3), january_timestamp(4)
                ),
                make_stage_event(9, "Rejected", january_timestamp(4)),
                make_stage_event(9, "Onsite", january_timestamp(5)),
            ]
        },
        [
            (2, "repeat", 9),
            (2, "overlap", 9),
            (3, "overlap", 9),
            (3, "gap", 9),
            (3, "backward", 9),
        ]
        + [(5, "after_terminal", 9)],
    ),
    feeds.candidate_history: (
        {
            "candidates": [{"owner": "Ivo"}],
            "candidate_feed": [
                make_change_message(1, 1, 1, candidate_id=1, owner="Ivo"),
                make_change_message(2, 2, 9, candidate_id=1, owner="Lost"),
                make_change_message(3, 2, 2, candidate_id=1, owner="Zo"),
                make_change_message(4, 3, 3, is_deleted=True, candidate_id=1),
                make_change_message(5, 4, 4, candidate_id=1, owner="Zo"),
                make_change_message(6, 4, 4, is_deleted=True, candidate_id=2),
            ],
        },
        [
            (1, 1, None, None, "Ivo", None, april_datetime(2)),
            (1, 2, None, None, "Zo", april_datetime(2), april_datetime(3)),
            (1, 3, None, None, "Zo", april_datetime(4), None),
        ],
    ),
    audits.cleaning_impact: (
        {
            "candidates": [
                {"full_name": "Ana"},
                {"full_name": "Ana ", "target_role": ""},
            ],
            "stage_events": [
                make_stage_event(1, " Offer"),
                make_stage_event(2, "Offer"),
                make_stage_event(2, "Hired"),
                make_stage_event(9, "Offer"),
            ],
        },
        [
            *(
                (step, 0, 0, 0)
                for step in (
                    "sourced",
                    "contacted",
                    "screen",
                    "interview",
                    "rejected",
                    "withdrawn",
                )
            ),
            ("offer", 2, 3, 1),
            ("hired", 1, 1, 0),
        ],
    ),
    cleanup.event_facts: (
        {
            "candidates": [{"target_role": " A", "owner": "Ivo"}],
            "stage_events": [
                make_stage_event(1, "X", january_timestamp(5), january_timestamp(4)),
                make_stage_event(1, "Hired", "tbd"),
                make_stage_event(1, "InvalidStage"),
                make_stage_event(9, "X"),
            ],
        },
        [
            (
                1,
                1,
                "X",
                None,
                " A",
                None,
                datetime(2025, 1, 5),
                datetime(2025, 1, 4),
                date(2025, 1, 5),
                "2025-00",
                -1,
            ),
            (2, 1, "Hired", None, " A", *[None] * 6),
        ],
    ),
    audits.hygiene_worklist: (
        {
            "candidates": [{"owner": "  ", "target_role": "\t"}],
            "stage_events": [
                make_stage_event(
                    9, "Hired ", january_timestamp(1), january_timestamp(1), owner="Zo"
                ),
                make_stage_event(
                    9, "Hired", january_timestamp(2), january_timestamp(1)
                ),
            ],
        },
        [
            ("missing_owner", 1, 1, "  "),
            ("missing_current_stage", 1, 1, "  "),
            ("invalid_stage_labels", 1, 9, "Zo"),
            ("stage_date_issues_exited_le_entered", 1, 9, "Zo"),
        ],
    ),
    audits.panel_scorecard_status: (
        {
            "candidates": [{"owner": " Ivo"}, {}],
            "stage_events": [
                make_stage_event(1, "Panel"),
                make_stage_event(1, "Panel"),
                make_stage_event(9, "Panel"),
                make_stage_event(2, "panel"),
            ],
            "scorecards": [score(9, None, None, None), score(2, "Al", "Craft", 3)],
        },
        [(1, " Ivo", 2, 0, False), (9, None, 1, 1, True)],
    ),
    # The broken records of the next two are made up for the test.
    loading.csv_file_audit: (
        {
            "csv_records": [
                *make_raw_records(
                    "market_map", "notes,Z,company", '"a,b",c,d', "a", "a,b,c,d", 'a"'
                ),
                *make_raw_records("x", "b,a", "1,2"),
            ]
        },
        [
            ("market_map", "a.csv", "notes,Z,company", 4, 2, 1)
            + ("est_comp_high,est_comp_low,hiring_signal,location,role_family", "Z"),
            ("x", "a.csv", "b,a", 1, 0, 0, "", "a,b"),
        ],
    ),
    loading.read_candidate_csv: (
        {
            "csv_records": make_raw_records(
                "candidates",
                "years_experience,full_name,candidate_id",
                ' 3.5 ," A ""B""",7',
                '95k,"NA",-7',
                '1,"A',
            )
        },
        [
            (1, False, 7, ' A "B"', None, None, None, 3.5, *[None] * 6),
            (2, False, *[None] * 12),
            (3, True, *[None] * 12),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The rows of the selected jobs, computed several at a time."""

    def rows_of(job, folder: str) -> list[tuple]:
        rows = job(spark.newSession(), folder).toArrow().to_pylist()
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value
                for value in row.values()
            )
            for row in rows
        ]

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    folders = {
        job: write_store(tmp_path_factory.mktemp(job.__name__), **EXAMPLES[job][0])
        for job in jobs
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            job: pool.submit(rows_of, job, folder) for job, folder in folders.items()
        }


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_gives_the_rows_that_were_worked_out_by_hand(results, job):
    found = results[job].result()
    expected = EXAMPLES[job][1]
    assert set(found) == set(expected) and len(found) == len(expected)
