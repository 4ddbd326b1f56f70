"""Schemas and constraints for every table that the jobs read or write."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER = LongType()
TEXT = StringType()


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    `label` names a required text column. A child table's foreign key has the same name as its parent's key
    column. `alias` is an alternative table name used in tracking system exports and analyst queries.
    """

    name: str
    schema: StructType
    key: str | None = None
    label: str | None = None
    parent: "Table | None" = None
    alias: str | None = None

    @property
    def names(self) -> list[str]:
        return [name for name in (self.name, self.alias) if name]

    @property
    def parent_key(self) -> str | None:
        return self.parent.key if self.parent else None

    @property
    def required(self) -> list[str]:
        """The non-nullable columns, excluding the primary key."""
        return [name for name in (self.parent_key, self.label) if name]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_columns(self) -> list[str]:
        return [name for name in (self.key, self.parent_key) if name]


# Dates and timestamps are stored as raw source strings, because the reports distinguish missing values
# from unparseable ones.
JOB_ROLES = Table(
    "job_roles",
    schema_of(
        role_id=INTEGER,
        role_name=TEXT,
        hiring_manager=TEXT,
        priority=TEXT,
        open_date=TEXT,
        target_close_date=TEXT,
        headcount=INTEGER,
        status=TEXT,
    ),
    key="role_id",
    label="role_name",
    alias="roles",
)
CANDIDATES = Table(
    "candidates",
    schema_of(
        candidate_id=INTEGER,
        full_name=TEXT,
        target_role=TEXT,
        current_company=TEXT,
        location=TEXT,
        years_experience=INTEGER,
        source_channel=TEXT,
        skills_text=TEXT,
        compensation_expectation=INTEGER,
        current_stage=TEXT,
        owner=TEXT,
        applied_at=TEXT,
    ),
    key="candidate_id",
    label="full_name",
)
STAGE_EVENTS = Table(
    "stage_events",
    schema_of(
        event_id=INTEGER,
        candidate_id=INTEGER,
        stage_name=TEXT,
        entered_stage_at=TEXT,
        exited_stage_at=TEXT,
        outcome=TEXT,
        owner=TEXT,
    ),
    key="event_id",
    label="stage_name",
    parent=CANDIDATES,
    alias="pipeline_events",
)
SCORECARDS = Table(
    "scorecards",
    schema_of(
        scorecard_id=INTEGER,
        candidate_id=INTEGER,
        interviewer_name=TEXT,
        interview_stage=TEXT,
        competency=TEXT,
        score=INTEGER,
        notes=TEXT,
        submitted_at=TEXT,
    ),
    key="scorecard_id",
    parent=CANDIDATES,
)
MARKET_MAP = Table(
    "market_map",
    schema_of(
        company=TEXT,
        role_family=TEXT,
        location=TEXT,
        est_comp_low=INTEGER,
        est_comp_high=INTEGER,
        hiring_signal=TEXT,
        notes=TEXT,
    ),
    alias="talent_market_map",
)

# In dependency order: parent tables come before their children.
STORED_TABLES = (JOB_ROLES, CANDIDATES, STAGE_EVENTS, SCORECARDS, MARKET_MAP)

# A CDC message consists of this envelope followed by the row's full after-image.
ENVELOPE_SCHEMA = schema_of(
    message_id=INTEGER,
    changed_at=TimestampType(),
    received_at=TimestampType(),
    is_deleted=BooleanType(),
)
CANDIDATE_FEED = Table(
    "candidate_feed", StructType(ENVELOPE_SCHEMA.fields + CANDIDATES.schema.fields)
)
EVENT_FEED = Table(
    "event_feed", StructType(ENVELOPE_SCHEMA.fields + STAGE_EVENTS.schema.fields)
)

# An unvalidated CSV export: one raw record per row, with the header of its source file.
CSV_RECORDS = Table(
    "csv_records",
    schema_of(
        record_id=INTEGER,
        table_name=TEXT,
        file_name=TEXT,
        header_line=TEXT,
        record_line=TEXT,
    ),
    key="record_id",
)
