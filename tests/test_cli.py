"""Tests for the CLI, exported report files and ad hoc SQL queries."""

import csv
import inspect

import pytest

from hirelens import cli
from hirelens.functions.times import days_between, parse_time, year_week
from hirelens.operators.hygiene import CHECK_NAMES
from hirelens.operators.kpis import KPI_NAMES
from hirelens.plans import adhoc, drilldowns, exports
from hirelens.schemas import STAGE_EVENTS, STORED_TABLES
from tests.rows import read_csv_dataset, write_csv_delivery, write_parquet


def test_help_lists_a_command_for_every_job(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert exc_info.value.code == 0
    assert (
        {"load-tables", "kpi-summary", "stream-weekly-metrics"}
        < cli.discover_jobs().keys()
        < set(help_tokens)
    )


def test_every_job_parameter_has_help_text():
    parameters = {
        name
        for job in cli.discover_jobs().values()
        for name in inspect.signature(job).parameters
    }
    assert parameters - {"spark", "pace", "stages"} == cli.PARAMETER_HELP.keys()


def test_quickstart_builds_dashboard_from_csv_files(spark, data_dir, tmp_path):
    csv_dir, store_dir, dashboard_dir = (
        str(tmp_path / name) for name in ("exports", "store", "dashboard")
    )
    assert (
        cli.main(
            ["export-tables", str(data_dir / "sf0.001"), "--out-dir", csv_dir], spark
        )
        == 0
    )
    assert (
        cli.main(["end-to-end-refresh", csv_dir, store_dir, dashboard_dir], spark) == 0
    )
    kpis = {
        row["metric"]: float(row["value"])
        for row in read_csv_dataset(tmp_path / "dashboard" / "kpi_summary")
    }
    assert (
        kpis["total_candidates"] > 120
        and 0 < kpis["hired"] <= kpis["offers"]
        and kpis["open_roles"] > 0
    )


def test_report_refresh_overwrites_all_datasets_with_sorted_rows(
    spark, sample_dir, awkward_dir, tmp_path
):
    for store_dir in (sample_dir, awkward_dir):
        assert (
            cli.main(["report-refresh", store_dir, "--out-dir", str(tmp_path)], spark)
            == 0
        )
    datasets = {
        folder.name: read_csv_dataset(folder) for folder in tmp_path.glob("[!_]*")
    }
    assert tuple(row["metric"] for row in datasets.pop("kpi_summary")) == KPI_NAMES
    assert (
        tuple(row["check_name"] for row in datasets.pop("data_hygiene_report"))
        == CHECK_NAMES
    )
    sort_keys = {
        "stage_metrics": lambda row: row["stage_name"],
        "stage_aging_report": lambda row: (
            row["stage_name"],
            -float(row["duration_days"]),
        ),
        "role_funnel_metrics": lambda row: -int(row["n_sourced"]),
        "weekly_metrics": lambda row: row["year_week"],
    }
    assert datasets == {
        name: sorted(datasets[name], key=sort_key)
        for name, sort_key in sort_keys.items()
    }
    assert (
        len(datasets["stage_aging_report"])
        == drilldowns.stale_intervals(spark, awkward_dir).count()
    )
    assert datasets["weekly_metrics"][0]["year_week"] == ""


def test_report_refresh_stops_at_first_failure(spark, tmp_path, capsys):
    write_parquet(tmp_path / "stage_events.parquet", STAGE_EVENTS, [])
    assert (
        cli.main(
            ["report-refresh", str(tmp_path), "--out-dir", str(tmp_path / "out")], spark
        )
        == 1
    )
    assert "no table candidates" in capsys.readouterr().err
    assert sorted(folder.name for folder in (tmp_path / "out").iterdir()) == [
        "stage_aging_report",
        "stage_metrics",
    ]


def test_failed_export_preserves_published_report_files(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    def publish_reports(store_dir: str) -> int:
        return cli.main(
            ["publish-report-files", store_dir, "--out-dir", str(tmp_path)], spark
        )

    def snapshot_output_dir() -> dict:
        return {
            path: path.is_file() and path.read_bytes() for path in tmp_path.rglob("*")
        }

    assert publish_reports(awkward_dir) == 0
    with open(tmp_path / "weekly_metrics.csv", newline="") as file:
        weeks = [row["year_week"] for row in csv.DictReader(file)]
    assert weeks == sorted(weeks) and weeks[0] == "" and len(weeks) > 3
    published_files = snapshot_output_dir()
    with monkeypatch.context() as patch:
        patch.setattr(
            exports.aging,
            "stage_metrics_of",
            lambda _: spark.range(9).selectExpr("1 / (id - 5) AS n"),
        )
        assert publish_reports(awkward_dir) == 1
    assert snapshot_output_dir() == published_files

    assert publish_reports(empty_dir) == 0
    assert {
        path.stem for path in tmp_path.glob("[a-z]*")
    } == exports.DASHBOARD_REPORTS.keys()
    assert (
        tmp_path / "stage_metrics.csv"
    ).read_text() == "stage_name,n_events,avg_days_in_stage,min_days,max_days\n"
    assert read_csv_dataset(tmp_path / "stage_aging_report") == []


def test_single_export_prints_first_ten_rows(spark, sample_dir, tmp_path, capsys):
    assert (
        cli.main(["weekly-metrics", sample_dir, "--out-dir", str(tmp_path)], spark) == 0
    )
    printed_values = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert printed_values[1:] == [
        row["year_week"] or "NULL"
        for row in read_csv_dataset(tmp_path / "weekly_metrics")[:10]
    ]


def test_rejected_load_returns_error_exit_code(spark, tmp_path, capsys):
    csv_dir = write_csv_delivery(tmp_path / "csv", scorecards=[{"candidate_id": 1}])
    assert (
        cli.main(
            ["load-tables", csv_dir, "--target-dir", str(tmp_path / "store")], spark
        )
        == 1
    )
    assert "breaks constraints" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["run-sql-file", "store"],
        ["run-sql-file", "store", "absent.sql"],
        ["kpi-summary", "store"],
    ],
)
def test_invalid_arguments_print_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_cli_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            [
                "stage-filter",
                awkward_dir,
                "--include",
                "Offer",
                "Hired",
                "--csv",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert {
        row["stage_name"] for row in read_csv_dataset(tmp_path / "stage_filter")
    } == {"Offer", "Hired"}
    assert (
        cli.main(
            [
                "kpi-history",
                awkward_dir,
                "--since",
                "2026-03-01",
                "--csv",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert [row["as_of"] for row in read_csv_dataset(tmp_path / "kpi_history")] == [
        "2026-03-01",
        "2026-04-01",
    ]


def test_sql_file_can_query_every_table_by_name_and_alias(spark, awkward_dir, tmp_path):
    table_names = [name for table in STORED_TABLES for name in table.names]
    query = " UNION ALL ".join(
        f"SELECT 'é{name}' AS name FROM {name} HAVING count(*) > 0"
        for name in table_names
    )
    (tmp_path / "query.sql").write_text(
        f"-- All tables\n{query};", encoding="utf-8-sig"
    )
    assert (
        cli.main(
            [
                "run-sql-file",
                awkward_dir,
                str(tmp_path / "query.sql"),
                "--csv",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert {row["name"] for row in read_csv_dataset(tmp_path / "run_sql_file")} == {
        f"é{name}" for name in table_names
    }


def test_sql_functions_match_column_expressions(spark, awkward_dir):
    query = """
        SELECT *, year_week(entered_stage_at) AS week, days_between(entered_stage_at, exited_stage_at) AS days
        FROM stage_events"""
    result_df = adhoc.sql_query(spark, awkward_dir, query)
    week = year_week(parse_time("entered_stage_at").cast("date"))
    days = days_between("entered_stage_at", "exited_stage_at")
    assert (
        result_df.select("week", "days").collect()
        == result_df.select(week, days).collect()
    )
