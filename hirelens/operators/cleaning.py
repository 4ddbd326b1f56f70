"""Build cleaned copies of the candidates and events tables.

Cleaning does not feed the reports, which read the raw tables. The cleaning functions accept typed or
all-string schemas, skip missing optional columns and pass unknown columns through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from hirelens.frames import (
    build_long_report,
    top_n_per_group,
    union_all,
    with_columns_computed_once,
)
from hirelens.functions import quoted_col
from hirelens.functions.labels import step_flag, step_mask
from hirelens.functions.numbers import to_integer, to_number
from hirelens.functions.text import is_blank, normalize_string, strip
from hirelens.schemas import TEXT
from hirelens.stages import STAGES, StageModel

# Deduplication key: applications that match on these columns are duplicates.
IDENTITY_COLUMNS = ("full_name", "current_company", "target_role")

# Columns to normalize or cast to numeric. Timestamp columns are left unchanged.
CANDIDATE_TEXT_COLUMNS = (
    "full_name",
    "target_role",
    "current_company",
    "location",
    "source_channel",
    "skills_text",
    "current_stage",
    "owner",
)
CANDIDATE_NUMERIC_COLUMNS = ("years_experience", "compensation_expectation")
EVENT_TEXT_COLUMNS = ("stage_name", "outcome", "owner")


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip whitespace from `columns` and replace nulls with empty strings. Missing columns are skipped."""
    return df.withColumns(
        {
            name: normalize_string(col(name).cast(TEXT))
            for name in columns
            if name in df.columns
        }
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to double, skipping missing columns. Non-numeric strings become null."""
    return df.withColumns(
        {
            field.name: (
                to_number(field.name)
                if field.dataType == TEXT
                else col(field.name).cast("double")
            )
            for field in df.schema
            if field.name in columns
        }
    )


def filter_blanks(df: DataFrame, column: str, keep_blank: bool = False) -> DataFrame:
    """Drop rows where `column` is blank or, with `keep_blank`, return only those rows."""
    return df.filter(is_blank(column) if keep_blank else ~is_blank(column))


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str] = IDENTITY_COLUMNS,
    id_column: str = "candidate_id",
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `id_column`. Null and non-numeric ids sort last.

    Ties are broken by the remaining columns so that the result is deterministic.
    """
    numeric_id = (
        to_integer(id_column)
        if df.schema[id_column].dataType == TEXT
        else col(id_column)
    )
    tiebreakers = [quoted_col(name) for name in df.columns if name not in keys]
    return top_n_per_group(
        df, keys, [numeric_id.asc_nulls_last(), *tiebreakers], 1, "_place"
    ).drop("_place")


def clean_candidates(candidates: DataFrame) -> DataFrame:
    """Normalize text, deduplicate by identity, and cast experience and compensation to numeric."""
    return coerce_numeric(
        dedup_keep_first(normalize_text(candidates, CANDIDATE_TEXT_COLUMNS)),
        CANDIDATE_NUMERIC_COLUMNS,
    )


def _filter_events_by_validity(
    events: DataFrame, valid: bool, stages: StageModel
) -> DataFrame:
    return normalize_text(events, EVENT_TEXT_COLUMNS).filter(
        col("stage_name").isin(*stages.valid) == valid
    )


def clean_events(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Normalize events, then keep those with a valid stage label. Ids and timestamps are not validated."""
    return _filter_events_by_validity(events, True, stages)


def get_invalid_events(events: DataFrame, stages: StageModel = STAGES) -> DataFrame:
    """Return the normalized events that `clean_events` drops."""
    return _filter_events_by_validity(events, False, stages)


def normalize_identities(candidates: DataFrame) -> DataFrame:
    """Return each application's `candidate_id` and normalized identity columns."""
    return normalize_text(
        candidates.select("candidate_id", *IDENTITY_COLUMNS), IDENTITY_COLUMNS
    )


def find_original_applications(candidates: DataFrame) -> DataFrame:
    """Return the lowest id (`original_id`) and `n_applications` for each normalized identity."""
    per_identity = normalize_identities(candidates).groupBy(*IDENTITY_COLUMNS)
    return per_identity.agg(
        F.min("candidate_id").alias("original_id"), count("*").alias("n_applications")
    )


def cleaning_report(
    candidates: DataFrame, events: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Count the duplicate applications and invalid events that cleaning would remove, as a dry run."""
    duplicate_count = zeroifnull(F.sum(col("n_applications") - 1))
    sources = [
        (
            find_original_applications(candidates),
            {"candidates_duplicates_removed": duplicate_count},
        ),
        (get_invalid_events(events, stages), {"invalid_stage_events": count("*")}),
    ]
    return build_long_report(
        sources,
        ["candidates_duplicates_removed", "invalid_stage_events"],
        "metric",
        "n",
    )


def cleaning_impact(
    candidates: DataFrame, events: DataFrame, stages: StageModel = STAGES
) -> DataFrame:
    """Compare each step's reach on raw data, after stripping labels, and after also deduplicating applications."""
    combined = union_all(
        with_columns_computed_once(
            events.select("candidate_id", "stage_name"), label=strip("stage_name")
        ),
        find_original_applications(candidates).select(
            col("original_id").alias("candidate_id"), lit(True).alias("survives")
        ),
    )
    masks = combined.groupBy("candidate_id").agg(
        step_mask("stage_name", stages.steps).alias("n_raw"),
        step_mask("label", stages.steps).alias("n_clean_labels"),
        when(bool_or("survives"), step_mask("label", stages.steps)).alias("n_clean"),
    )
    mask_columns = masks.columns[1:]
    step_structs = [
        struct(
            lit(step.name).alias("step"),
            *(
                count_if(step_flag(name, index) == 1).alias(name)
                for name in mask_columns
            ),
        )
        for index, step in enumerate(stages.steps)
    ]
    return masks.agg(array(*step_structs).alias("rows")).select(inline("rows"))
