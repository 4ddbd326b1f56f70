"""Compare the shared column expressions against the Python standard library."""

import csv
import itertools
import sys
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, floor, transform

from hirelens.frames import create_small_df
from hirelens.functions import csv_fields, numbers, text, times
from hirelens.schemas import TEXT, schema_of
from tests.awkward import UNREADABLE_TIMES


def evaluate_expression(spark, expression, values) -> dict:
    """Evaluate the expression on a string column named `value` and map each input to its result."""
    df = create_small_df(
        spark, [{"value": value} for value in values], schema_of(value=TEXT)
    )
    return dict(df.select("value", expression).collect())


def test_strip_matches_python_str_strip(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    non_whitespace = [
        "\x00",
        "\x1b",
        "!",
        "~",
        "\x7f",
        "à",
        "\u180e",
        "\u200b",
        "\ufeff",
        "𠮷",
    ]
    values = [
        template.format(char)
        for char in whitespace + non_whitespace
        for template in ("{0}", "{0}a", "a{0}", "{0} a{0}b {0}")
    ]
    assert evaluate_expression(spark, text.strip("value"), ["", *values]) == {
        value: value.strip() for value in ["", *values]
    }


def test_is_blank_trims_only_spaces_but_normalize_strips_all_whitespace(spark):
    values = [None, "", "  ", "\t"]
    assert evaluate_expression(spark, text.is_blank("value"), values) == {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
    }
    assert evaluate_expression(
        spark, text.normalize_string("value"), values
    ) == dict.fromkeys(values, "")


def test_parse_skills_normalizes_deduplicates_and_sorts(spark):
    expected = {
        "SQL,\xa0first aid ,,sql, C++": ["c++", "first aid", "sql"],
        " , ": [],
        None: [],
    }
    assert evaluate_expression(spark, text.parse_skills("value"), expected) == expected


def test_words_preserves_accents_and_inner_punctuation(spark):
    expected = {
        "Didn't see trade-offs - in the CAFÉ.": [
            "didn't",
            "see",
            "trade-offs",
            "in",
            "the",
            "café",
        ],
        None: [],
    }
    assert evaluate_expression(spark, text.words("value"), expected) == expected


def test_valid_timestamps_are_parsed_as_timezone_naive(spark):
    values = [
        "2024-02-29",
        "2026-03-08T02:30:00",
        "2025-11-02 01:30:00",
        "0001-01-01",
        "1582-10-10T12:00:00",
    ]
    values += ["1969-12-31T23:59:59", "9999-12-31T23:59:59"]
    datetimes = {value: datetime.fromisoformat(value) for value in values}
    seconds = times.parse_epoch_seconds("value")
    assert evaluate_expression(spark, seconds, values) == {
        value: times.to_epoch_seconds(datetimes[value]) for value in values
    }
    assert evaluate_expression(spark, times.format_iso_timestamp(seconds), values) == {
        value: datetimes[value].isoformat() for value in values
    }
    assert evaluate_expression(spark, times.seconds_to_date(seconds), values) == {
        value: datetimes[value].date() for value in values
    }


def test_invalid_timestamps_parse_to_null(spark):
    assert evaluate_expression(
        spark, times.parse_time("value"), UNREADABLE_TIMES
    ) == dict.fromkeys(UNREADABLE_TIMES)


def test_year_week_matches_strftime_over_full_calendar_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(29 * 366)]
    expected = {day.isoformat(): day.strftime("%Y-%W") for day in days} | {
        "0001-01-01": "0001-01",
        None: None,
    }
    assert (
        evaluate_expression(spark, times.year_week(col("value").cast("date")), expected)
        == expected
    )


def test_add_duration_ignores_daylight_saving(spark):
    shifted_timestamp = times.format_iso_timestamp(
        times.add_duration(times.parse_epoch_seconds("value"), days=1, hours=2)
    )
    assert evaluate_expression(spark, shifted_timestamp, ["2026-03-07T00:30:00"]) == {
        "2026-03-07T00:30:00": "2026-03-08T02:30:00"
    }


def test_rate_rounds_half_up(spark):
    ratios_df = spark.range(401 * 401).select(
        (col("id") % 401).alias("part"), floor(col("id") / 401).alias("whole")
    )
    for numerator, denominator, rate in ratios_df.select(
        "*", numbers.rate("part", "whole")
    ).collect():
        assert rate == (
            (2000 * numerator + denominator) // (2 * denominator) / 1000
            if denominator
            else None
        )


def test_to_number_accepts_only_finite_decimals(spark):
    expected = {"3.5": 3.5, " 7 ": 7.0, "-.5": -0.5, "+1e3": 1000.0, "4.": 4.0}
    expected |= dict.fromkeys(
        [
            "95k",
            "5,000",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            "1d",
            ".",
            "\t7",
            "٧",
            "",
            None,
        ]
    )
    assert evaluate_expression(spark, numbers.to_number("value"), expected) == expected


def test_to_integer_accepts_zero_fractional_part(spark):
    expected = {
        "4.0": 4,
        "-2": -2,
        "9007199254740993": 9007199254740993,
        "3.5": None,
        "1e30": None,
        "four": None,
    }
    assert evaluate_expression(spark, numbers.to_integer("value"), expected) == expected


def test_to_id_accepts_up_to_eighteen_digits(spark):
    expected = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["1" * 19, " 7", "7\n", "-7", "7.0", "٧", ""]
    )
    assert evaluate_expression(spark, numbers.to_id("value"), expected) == expected


def parse_csv_record_strict(line: str) -> list[str | None] | None:
    """Parse a record with `csv.reader`, returning None if no valid quoting of its fields reproduces the line."""
    fields = next(csv.reader([line])) or [""]
    quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    quoting_variants = [
        [quoted] if set(field) & set('",') else [quoted, field]
        for field, quoted in zip(fields, quoted_fields)
    ]
    if line in map(",".join, itertools.product(*quoting_variants)):
        return [field or None for field in fields]
    return None


def test_split_fields_follows_rfc_4180_for_all_short_records(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('",\\', repeat=length)
    ]
    fields = transform(csv_fields.split_fields("value"), csv_fields.field_text)
    assert evaluate_expression(spark, fields, lines) == {
        line: parse_csv_record_strict(line) for line in lines
    }


def test_large_field_with_many_escaped_quotes_is_not_truncated(spark):
    note = 'a "b",\n' * 100_000
    line = '1,"' + note.replace('"', '""') + '"'
    assert evaluate_expression(
        spark, csv_fields.field_text(csv_fields.split_fields("value")[1]), [line]
    ) == {line: note}
