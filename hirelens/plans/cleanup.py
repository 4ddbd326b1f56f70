"""Jobs that write cleaned, merged or enriched copies of the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from hirelens.frames import build_long_report, union_all
from hirelens.functions.numbers import to_integer
from hirelens.operators import cleaning, duplicates, events, records
from hirelens.operators.records import MALFORMED
from hirelens.plans.exports import export, export_all
from hirelens.plans.inputs import read_raw_records
from hirelens.schemas import (
    CANDIDATES,
    INTEGER,
    SCORECARDS,
    STAGE_EVENTS,
    Table,
    schema_of,
)
from hirelens.session import run_in_parallel
from hirelens.sources.scratch import materialize
from hirelens.sources.store import Store

MERGED_IDS = Table(
    "merged_candidate_ids",
    schema_of(candidate_id=INTEGER, original_id=INTEGER),
    key="candidate_id",
)


def clean_candidates(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored candidates with normalised text, deduplicated by identity and sorted by id."""
    cleaned_df = cleaning.clean_candidates(Store(spark, store_dir).candidates)
    return export(cleaned_df.orderBy("candidate_id"), "candidates_clean", out_dir)


def clean_events(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored events whose stage label is valid after text normalisation."""
    return export(
        cleaning.clean_events(Store(spark, store_dir).events), "events_clean", out_dir
    )


def invalid_events(
    spark: SparkSession, store_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a quarantine dataset of stored events whose stage label is invalid after text normalisation."""
    return export(
        cleaning.get_invalid_events(Store(spark, store_dir).events),
        "invalid_stage_events",
        out_dir,
    )


def clean_and_validate(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean raw candidate and event records, export both datasets and quarantine invalid events.

    `raw_dir` holds either a raw records table or a CSV delivery. Returns counters (`metric`, `n`) that
    account for every record.
    """
    tables = (CANDIDATES, STAGE_EVENTS)
    records_df = read_raw_records(spark, raw_dir, tables)
    parsed_dfs = run_in_parallel(
        spark, lambda table: materialize(_parse_raw_table(records_df, table)), tables
    )
    raw_candidates_df, raw_events_df = (
        df.filter(~col(MALFORMED)).drop(MALFORMED) for df in parsed_dfs
    )
    datasets = {
        "candidates_clean": cleaning.clean_candidates(raw_candidates_df).orderBy(
            to_integer("candidate_id").asc_nulls_last(), *cleaning.IDENTITY_COLUMNS
        ),
        "events_clean": cleaning.clean_events(raw_events_df),
        "invalid_stage_events": cleaning.get_invalid_events(raw_events_df),
    }
    exported_dfs = export_all(datasets, out_dir)

    n_duplicates = zeroifnull(F.sum(col("n_applications") - 1))
    counters = [
        *((df, {name: count("*")}) for name, df in exported_dfs.items()),
        (
            cleaning.find_original_applications(raw_candidates_df),
            {"candidates_duplicates_removed": n_duplicates},
        ),
        (
            union_all(*(df.select(MALFORMED) for df in parsed_dfs)),
            {"malformed_records": count_if(MALFORMED)},
        ),
    ]
    return build_long_report(
        counters,
        sorted(name for _, counter in counters for name in counter),
        "metric",
        "n",
    )


def _parse_raw_table(records_df: DataFrame, table: Table) -> DataFrame:
    return records.parse_text_rows(
        records_df, table, records.extra_columns(records_df, table)
    )


def sync_current_stage(
    spark: SparkSession, store_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rewrite the candidates with `current_stage` taken from their latest event.

    The target may be the source store: readers see the old table version until the new one is fully written.
    """
    store = Store(spark, store_dir)
    table = Store.or_scratch(spark, target_dir).table(CANDIDATES)
    table.replace(events.sync_current_stage(store.candidates, store.events))
    return table.read()


def event_facts(
    spark: SparkSession, store_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the `event_facts` table: typed events with role, channel, date buckets and time in stage.

    Dashboard tools and analysts can filter and aggregate it without parsing timestamps or joining.
    """
    store = Store(spark, store_dir)
    facts_df = events.event_facts(store.events, store.candidates)
    return Store.or_scratch(spark, target_dir).save("event_facts", facts_df)


def merge_duplicate_candidates(
    spark: SparkSession, store_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Deduplicate applications and reassign their events and scorecards to the surviving record.

    The staged tables are published only after checking that they reference no removed id. Candidates are published
    last, so the target never has orphaned rows. Returns a post-merge summary for each surviving record.
    """
    store = Store(spark, store_dir)
    target = Store.or_scratch(spark, target_dir)
    source_dfs = {
        table.name: store.read(table)
        for table in (CANDIDATES, STAGE_EVENTS, SCORECARDS)
    }
    survivor_map_df = materialize(duplicates.survivor_map(source_dfs[CANDIDATES.name]))

    def stage_table(table: Table):
        df = source_dfs[table.name]
        if table is CANDIDATES:
            return target.table(table).stage(
                df.join(survivor_map_df, "candidate_id", "left_anti")
            )
        return target.table(table).stage(
            duplicates.move_to_survivors(df, survivor_map_df, table.key)
        )

    tables = (STAGE_EVENTS, SCORECARDS, CANDIDATES)
    staged = list(
        zip(map(target.table, tables), run_in_parallel(spark, stage_table, tables))
    )
    referenced_ids_df = union_all(
        *(table.scan(version).select("candidate_id") for table, version in staged)
    ).distinct()
    if not referenced_ids_df.join(survivor_map_df, "candidate_id").isEmpty():
        raise RuntimeError(
            "the merged tables still refer to removed candidates, so nothing was replaced"
        )
    target.table(MERGED_IDS).merge(survivor_map_df)
    for table, version in staged:
        table.publish(version)
    return duplicates.merge_summary(*source_dfs.values(), survivor_map_df)
