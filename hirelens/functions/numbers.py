"""Column expressions for rates, durations in days and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from hirelens.functions import as_column
from hirelens.functions.times import SECONDS_PER_DAY

# Spark's cast alone would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
ID_PATTERN = r"\A\d{1,18}\z"


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the uncapped ratio rounded half up to three decimals, or null if the denominator is zero."""
    return F.round(try_divide(numerator, denominator), 3)


def mean_days(seconds: Column | str) -> Column:
    """Aggregate seconds to a mean in days. Dividing only once keeps floating-point error from shifting rounding ties."""
    return try_divide(
        F.sum(as_column(seconds).cast("double")), count(seconds) * SECONDS_PER_DAY
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign, fraction, exponent and surrounding spaces; null if invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def to_integer(text: Column | str) -> Column:
    """Parse an integer, accepting spreadsheet-style values such as `4.0`; null if invalid."""
    number = to_number(text)
    integer_value = when(number == rint(number), number.try_cast("long"))
    return coalesce(as_column(text).try_cast("long"), integer_value)


def to_id(text: Column | str) -> Column:
    """Parse an id consisting only of 1 to 18 ASCII digits; null if invalid."""
    text = as_column(text)
    return when(text.rlike(ID_PATTERN), text.try_cast("long"))
