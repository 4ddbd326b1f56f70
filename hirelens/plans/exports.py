"""CSV exports of the stored tables and the six dashboard datasets, individually or together."""

from collections.abc import Callable, Mapping
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from hirelens.frames import sort_by_label_order, union_all
from hirelens.operators import aging, funnel, hygiene, kpis, rollups
from hirelens.operators.counts import table_counts
from hirelens.session import run_in_parallel, run_with_ordered_commit
from hirelens.sources.csv_files import publish_csv
from hirelens.sources.scratch import materialize, create_scratch_dir
from hirelens.sources.store import Store


def export(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Overwrite `<out_dir>/<name>` with `df` as CSV with a header, and return a DataFrame that reads it back."""
    return publish_csv(
        df, out_dir or create_scratch_dir(df.sparkSession, "export"), name
    )


def export_all(
    datasets: Mapping[str, DataFrame], out_dir: str | None
) -> dict[str, DataFrame]:
    """Run `export` on several datasets in parallel."""
    spark = next(iter(datasets.values())).sparkSession
    return dict(
        zip(
            datasets,
            run_in_parallel(
                spark,
                lambda name: export(datasets[name], name, out_dir),
                list(datasets),
            ),
        )
    )


def export_tables(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the five stored tables as a CSV delivery, and count the rows written."""
    return table_counts(export_all(Store(spark, store_dir).read_all(), out_dir))


def stage_metrics(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the count and the mean, minimum and maximum duration for each stage."""
    return export(
        aging.stage_metrics(Store(spark, store_dir).events), "stage_metrics", out_dir
    )


def stage_aging_report(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every completed stage interval longer than seven days."""
    return export(
        aging.stale_intervals(Store(spark, store_dir).events),
        "stage_aging_report",
        out_dir,
    )


def data_hygiene_report(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the eight data-quality counts."""
    store = Store(spark, store_dir)
    report_df = hygiene.data_hygiene_report(
        store.candidates, store.events, store.scorecards
    )
    return export(report_df, "data_hygiene_report", out_dir)


def kpi_summary(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the eleven headline KPIs."""
    store = Store(spark, store_dir)
    report_df = kpis.kpi_summary(
        store.roles, store.candidates, store.events, store.scorecards
    )
    return export(report_df, "kpi_summary", out_dir)


def role_funnel_metrics(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export funnel reach and step-to-step conversion for each target role."""
    store = Store(spark, store_dir)
    report_df = funnel.role_funnel_metrics(store.events, store.candidates)
    return funnel.order_by_funnel_size(
        export(report_df, "role_funnel_metrics", out_dir)
    )


def weekly_metrics(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export weekly counts of distinct candidates entering each funnel step or exit."""
    report_df = funnel.weekly_metrics(Store(spark, store_dir).events)
    return export(report_df, "weekly_metrics", out_dir).orderBy("year_week")


# Dashboard datasets in refresh order, each mapped to the column summed for its control total.
DASHBOARD_REPORTS = {
    "stage_metrics": "n_events",
    "stage_aging_report": "duration_days",
    "data_hygiene_report": "n",
    "kpi_summary": "value",
    "role_funnel_metrics": "n_sourced",
    "weekly_metrics": "sourced",
}
# The only report with one row per stage interval, which makes it too large for a single file.
_UNBOUNDED_REPORT = "stage_aging_report"


def _materialize_lazily(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes `build()` on first use while concurrent callers block."""
    lock = Lock()
    materialize_once = cache(lambda: materialize(build()))

    def read() -> DataFrame:
        with lock:
            return materialize_once()

    return read


class Dashboard:
    """Builds the six reports from three scans of the events: by stage interval, by candidate and by week.

    Shared aggregates are computed on first use, so a failure in one does not block earlier reports in a refresh.
    """

    def __init__(self, store: Store):
        self._store = store
        self._stays = _materialize_lazily(lambda: aging.aggregate_stays(store.events))
        self._histories = _materialize_lazily(
            lambda: rollups.candidate_rollup(store.events, store.scorecards)
        )

    def report(self, name: str) -> DataFrame:
        store = self._store
        get_stays = self._stays
        get_rollup = self._histories
        builders = {
            "stage_metrics": lambda: aging.stage_metrics_of(get_stays()),
            "stage_aging_report": lambda: aging.sort_stale_stays(
                aging.extract_stale_stays(get_stays())
            ),
            "data_hygiene_report": lambda: rollups.data_hygiene_report(
                store.candidates, get_rollup()
            ),
            "kpi_summary": lambda: rollups.kpi_summary(
                store.roles, store.candidates, get_rollup(), get_stays()
            ),
            "role_funnel_metrics": lambda: rollups.role_funnel_metrics(
                store.candidates, get_rollup()
            ),
            "weekly_metrics": lambda: funnel.weekly_metrics(store.events),
        }
        return builders[name]()


def report_refresh(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh all six dashboard datasets, stopping at the first failure.

    Datasets are computed in parallel and committed in order, so those after a failed one are left unchanged.
    Returns each dataset's row count and control total, computed from the written files.
    """
    out_dir, dashboard = out_dir or create_scratch_dir(spark, "dashboard"), Dashboard(
        Store(spark, store_dir)
    )
    names = list(DASHBOARD_REPORTS)

    def refresh_report(name: str, wait_to_commit: Callable[[], object]) -> DataFrame:
        return publish_csv(dashboard.report(name), out_dir, name, wait_to_commit).agg(
            lit(name).alias("report"),
            lit(names.index(name) + 1).alias("report_no"),
            count("*").alias("n_rows"),
            zeroifnull(F.sum(DASHBOARD_REPORTS[name]))
            .cast("double")
            .alias("control_total"),
        )

    return sort_by_label_order(
        union_all(*run_with_ordered_commit(spark, refresh_report, names)),
        "report",
        names,
    )


def publish_reports(
    build_report: Callable[[str], DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    """Publish `build_report(name)` for each dataset in order, and return the outputs keyed by file or directory name."""
    file_names = {
        name: name if name == _UNBOUNDED_REPORT else f"{name}.csv"
        for name in DASHBOARD_REPORTS
    }

    def publish(name: str, wait_to_commit: Callable[[], object]) -> DataFrame:
        return publish_csv(
            build_report(name), out_dir, file_names[name], wait_to_commit
        )

    return dict(
        zip(
            file_names.values(),
            run_with_ordered_commit(
                SparkSession.active(), publish, list(DASHBOARD_REPORTS)
            ),
        )
    )


def publish_report_files(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the reports under fixed names, such as `kpi_summary.csv`, for tools that read one file per report.

    `stage_aging_report` remains a directory. A report replaces its previous version only once fully written, and
    the first failure stops the job. Returns each report's row count.
    """
    out_dir = out_dir or create_scratch_dir(spark, "dashboard")
    published_dfs = publish_reports(Dashboard(Store(spark, store_dir)).report, out_dir)
    return table_counts(dict(zip(DASHBOARD_REPORTS, published_dfs.values()))).toDF(
        "report", "n_rows"
    )
