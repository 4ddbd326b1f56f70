"""Command-line interface: `python -m hirelens <job> <folder> [options]`.

Each job is a library function. Its parameters become the command's arguments and its docstring the help text.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hirelens.plans import (
    adhoc,
    audits,
    cards,
    cleanup,
    conversion,
    drilldowns,
    exports,
    feeds,
    interviews,
    loading,
    predictions,
    refresh,
    retention,
    sourcing,
    speed,
    summaries,
)
from hirelens.session import build_session
from hirelens.streaming import feed, followups, reports
from hirelens.streaming.runner import Pace

BATCH_MODULES = (
    loading,
    exports,
    refresh,
    cleanup,
    feeds,
    retention,
    adhoc,
    audits,
    cards,
    drilldowns,
    conversion,
    speed,
    interviews,
    sourcing,
    summaries,
    predictions,
)
STREAM_MODULES = (feed, reports, followups)

# Predicates on a load job's result that return True if the input was rejected.
FAILURE_CHECKS: dict[Callable, Callable[[DataFrame], bool]] = {
    loading.load_tables: lambda result_df: not result_df.filter(
        "n_violations > 0"
    ).isEmpty(),
    loading.gated_load: lambda result_df: not result_df.filter("n > 0").isEmpty(),
    refresh.end_to_end_refresh: lambda result_df: result_df.isEmpty(),
}

# Help text by parameter name. A name has the same meaning in every job.
PARAMETER_HELP = {
    "store_dir": "the folder of stored tables",
    "csv_dir": "the folder of delivered CSV files",
    "raw_dir": "a folder of delivered CSV files, or a store with the table csv_records",
    "inbox_dir": "the folder that holds a landing folder <table>.parquet for each input",
    "target_dir": "the store to write to, which may be the one that is read",
    "old_dir": "the store with the earlier snapshot",
    "new_dir": "the store with the later snapshot",
    "cut_off": "purge those whose last activity was before this date",
    "out_dir": "the folder to write to",
    "sql_file": "a UTF-8 file with one Spark SQL query",
    "query": "one Spark SQL query",
    "as_of": "report as at midnight on this date",
    "since": "the first month to report",
    "train_before": "learn from what happened before this date",
    "start": "the Monday of the first week to forecast",
    "n_weeks": "how many weeks to forecast",
    "n_batches": "into how many batches to divide the pending messages",
    "stop_after": "end this run after so many batches",
    "max_steps": "end this run after so many steps",
    "stage": "a stage label",
    "requires": "the label that must accompany it",
    "include": "keep only these labels",
    "exclude": "leave out these labels",
    "column": "a column of the candidates",
    "keys": "the columns that make two applications the same",
    "days": "the longest stay that is not stale",
    "places": "how many to list per role",
    "max_edits": "by how many characters two names may differ",
    "min_share": "the least share of the applicants worth listing",
    "min_similarity": "the least share of two people's skills that both must have",
    "n_segments": "how many pools to form",
}


def discover_jobs(
    modules: Sequence[ModuleType] = (*BATCH_MODULES, *STREAM_MODULES)
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` that take a `spark` parameter, keyed by command name."""
    jobs = {}
    for module in modules:
        prefix = "stream-" if module in STREAM_MODULES else ""
        for name, job in vars(module).items():
            is_public_function = (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_public_function and "spark" in inspect.signature(job).parameters:
                jobs[prefix + name.replace("_", "-")] = job
    return jobs


def _existing_file(text: str) -> Path:
    if not Path(text).is_file():
        raise argparse.ArgumentTypeError(f"no such file: {text}")
    return Path(text)


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Path: _existing_file,
}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    if arg_type is Pace:
        subparser.add_argument(
            "--interval", help="keep watching at this interval, such as '1 minute'"
        )
        subparser.add_argument("--max-files", type=int, help="files per batch")
    elif arg_type in _ARGUMENT_PARSERS and parameter.default is parameter.empty:
        subparser.add_argument(
            parameter.name, type=_ARGUMENT_PARSERS[arg_type], help=help_text
        )
    elif arg_type in _ARGUMENT_PARSERS:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_ARGUMENT_PARSERS[arg_type],
            nargs="*" if typing.get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            # Scratch directories are deleted on exit, so commands that write need an explicit output directory.
            required=parameter.name.endswith("_dir"),
            help=help_text + (" (default: %(default)s)" if parameter.default else ""),
        )


def build_parser(
    program: str,
    description: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    parameter_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter, parameter_help.get(parameter.name, ""))
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="N",
            help="first rows to print (default: 10)",
        )
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="also write the whole result to FOLDER/<job> as CSV",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    return run(
        build_parser(
            "hirelens",
            "Recruiting analytics on Apache Spark.",
            discover_jobs(),
            PARAMETER_HELP,
        ),
        argv,
        spark,
    )


def run(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> int:
    """Run one job. The exit code is 0 on success, 1 on failure or rejected input, and 2 on a usage error."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arg_values = {
        **vars(args),
        "pace": Pace(vars(args).get("interval"), vars(args).get("max_files")),
    }
    job_kwargs = {
        name: arg_values[name]
        for name in inspect.signature(args.job).parameters
        if name in arg_values
    }
    try:
        result_df = args.job(spark or build_session(), **job_kwargs)
        display_df = (
            exports.export(result_df, args.job.__name__, args.csv)
            if args.csv
            else result_df
        )
        if args.show:
            display_df.show(args.show, truncate=False)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"hirelens: {error}", file=sys.stderr)
        return 1
    if args.job in FAILURE_CHECKS and FAILURE_CHECKS[args.job](result_df):
        print(
            "hirelens: the delivery breaks constraints, so the stored tables were left as they were",
            file=sys.stderr,
        )
        return 1
    return 0
