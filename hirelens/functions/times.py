"""Timezone-naive timestamps and calendar buckets for reports.

Source timestamps are strings without a time zone. Operators convert them to whole seconds since
1970-01-01T00:00:00, so a day always has 86,400 seconds and results do not depend on the session time zone.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofyear,
    expr,
    floor,
    lit,
    lpad,
    overlay,
    replace,
    weekday,
    when,
    year,
)

from hirelens.functions import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The accepted timestamp format. Spark's cast alone would also accept "2025", "2025-3-1" and time zone suffixes.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d)?\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_time(value: Column | str) -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by `T` or a space and `HH:mm:ss`; null if invalid."""
    text = as_column(value).cast("string")
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_epoch_seconds(value: Column | str) -> Column:
    return (parse_time(value) - _epoch()).cast("long")


def to_epoch_seconds(value: date | datetime) -> int:
    """Convert a Python date (at midnight) or naive datetime to epoch seconds, matching `parse_epoch_seconds`."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return int((value - datetime(1970, 1, 1)).total_seconds())


def seconds_to_timestamp(seconds: Column | str) -> Column:
    return _epoch() + as_column(seconds).cast("interval second")


def seconds_to_epoch_day(seconds: Column | str) -> Column:
    return floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")


def seconds_to_date(seconds: Column | str) -> Column:
    return date_from_unix_date(seconds_to_epoch_day(seconds))


def format_iso_timestamp(seconds: Column | str) -> Column:
    """Format epoch seconds as `yyyy-MM-ddTHH:mm:ss`. `date_format` would shift times that fall in a DST gap."""
    return replace(seconds_to_timestamp(seconds).cast("string"), lit(" "), lit("T"))


def add_duration(
    seconds: Column, days: Column | int = 0, hours: Column | int = 0
) -> Column:
    return seconds.cast("long") + days * SECONDS_PER_DAY + hours * SECONDS_PER_HOUR


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed seconds from `start` to `end`, or null if either timestamp is invalid."""
    return (parse_time(end) - parse_time(start)).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY


def is_at_or_before(left: Column | str, right: Column | str) -> Column:
    """Return true if both timestamps are valid and `left` <= `right`; otherwise false or null."""
    # Valid dates sort lexicographically, which rules out most pairs without parsing them.
    left_date = F.left(as_column(left).cast("string"), lit(10))
    return (left_date <= as_column(right).cast("string")) & (
        parse_time(left) <= parse_time(right)
    )


def week_start(date_col: Column) -> Column:
    """Return the Monday of the date's week."""
    return date_sub(date_col, weekday(date_col))


def week_number(date_col: Column | str) -> Column:
    """Return the reporting week as the integer yyyyWW.

    Weeks start on Monday and never cross a year boundary: the days before a year's first Monday are week 0.
    This differs from the ISO week returned by `weekofyear`.
    """
    week_of_year = floor((dayofyear(date_col) + 6 - weekday(date_col)) / 7)
    return (year(date_col) * 100 + week_of_year).cast("int")


def format_week_label(week: Column | str) -> Column:
    """Format a `week_number` as `yyyy-WW`."""
    return overlay(lpad(as_column(week).cast("string"), 6, "0"), lit("-"), 5, 0)


def year_week(date_col: Column | str) -> Column:
    return format_week_label(week_number(date_col))
