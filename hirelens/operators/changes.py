"""Change data capture (CDC): validate, deduplicate and apply change messages, and build row history.

Messages may arrive late, duplicated or out of order. For each key the message with the latest `changed_at`
wins, with ties broken by the higher `message_id`. Any message is treated as newer than the stored row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from hirelens.frames import union_all
from hirelens.operators.constraints import is_missing_required, find_orphan_keys
from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.scale.timeline import Timeline, next_row, previous_row, running_sum
from hirelens.schemas import Table

MESSAGE_ORDER = ("changed_at", "message_id")
TRACKED_COLUMNS = ("target_role", "current_stage", "owner")

_MIN_CHANGE_TIME = -(2**62)


def get_latest_messages(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest message for each key. Also supports streaming DataFrames."""
    payload_columns = [
        name for name in feed.columns if name not in (*keys, *MESSAGE_ORDER)
    ]
    message = struct(
        *(name for name in MESSAGE_ORDER if name not in keys), *payload_columns
    )
    return (
        feed.groupBy(*keys)
        .agg(F.max(message).alias("message"))
        .select(*keys, "message.*")
    )


def filter_newer_messages(
    messages: DataFrame, applied: DataFrame, key: str
) -> DataFrame:
    """Keep the messages (one per key) that are newer than the one already `applied` to their key, if any."""
    high_water_marks = applied.select(key, struct(*MESSAGE_ORDER).alias("applied"))
    joined = messages.join(high_water_marks, key, "left")
    return joined.filter(
        isnull("applied") | (struct(*MESSAGE_ORDER) > col("applied"))
    ).drop("applied")


def with_rejection_reason(
    feed: DataFrame, table: Table, parent_ids: DataFrame | None = None
) -> DataFrame:
    """Add a `reason` column: missing_required, unknown_parent if the parent is not in `parent_ids`, or null."""
    reason = when(is_missing_required(table), "missing_required")
    if parent_ids is None:
        return feed.withColumn("reason", reason)
    key = table.parent_key
    joined = salted_lookup_join(
        feed, find_orphan_keys(feed, parent_ids, key), [key], "message_id", how="left"
    )
    return joined.select(
        *feed.columns,
        reason.when(isnotnull("n_orphans"), "unknown_parent").alias("reason")
    )


def apply_messages(target: DataFrame, messages: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes to `target`. Expects one message per key."""
    unchanged = target.join(messages.select(key), key, "left_anti")
    return unchanged.unionByName(
        messages.filter(~col("is_deleted")).select(target.columns)
    )


def diff_snapshots(old: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    """Return `row_id`, `change`, `changed_columns` and the `old` and `new` rows for each key whose row differs.

    Raw values are compared with null-safe equality.
    """
    snapshots = {"old": old, "new": new}
    old, new = (
        df.select(table.key, struct(*table.columns).alias(side))
        for side, df in snapshots.items()
    )
    diff = old.join(new, table.key, "full").filter(~col("old").eqNullSafe(col("new")))
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_names = (
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in table.columns
    )
    changed_columns = when(change == "changed", concat_ws(",", *changed_names)).alias(
        "changed_columns"
    )
    return diff.select(
        col(table.key).alias("row_id"),
        change.alias("change"),
        changed_columns,
        "old",
        "new",
    )


def build_candidate_history(
    candidates: DataFrame, feed: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history of each candidate's `tracked` columns, with a validity period per version.

    The stored row is the first version and has a null `valid_from`. A no-op message creates no version,
    and a delete closes the current version without opening a new one.
    """
    values: Column = struct(*tracked)
    messages = feed.filter(isnotnull("candidate_id")).select(
        "candidate_id", *MESSAGE_ORDER, "is_deleted", *tracked
    )
    changes = get_latest_messages(messages, ["candidate_id", "changed_at"]).select(
        "candidate_id",
        unix_micros("changed_at").alias("moment"),
        col("changed_at").alias("valid_from"),
        when(~col("is_deleted"), values).alias("state"),
    )
    initial_states = candidates.select(
        "candidate_id", lit(_MIN_CHANGE_TIME).alias("moment"), values.alias("state")
    )

    timeline = Timeline.of(
        changes,
        ["candidate_id"],
        ["moment"],
        HotGroups.find(messages, ["candidate_id"]),
    )
    states = timeline.annotate(
        union_all(changes, initial_states), before=previous_row("state")
    )
    transitions = states.filter(~col("state").eqNullSafe(col("before.state"))).drop(
        "before"
    )
    opens_version = isnotnull("state")
    versions = timeline.annotate(
        transitions,
        opened=running_sum(opens_version.cast("int")),
        after=next_row("valid_from"),
    )
    return versions.filter(opens_version).select(
        "candidate_id",
        col("opened").cast("int").alias("version_no"),
        "state.*",
        "valid_from",
        col("after.valid_from").alias("valid_to"),
    )
