"""Normalisation and tokenisation of free-text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    substring,
    transform,
    trim,
    when,
)

from hirelens.functions import as_column

# Unicode's White_Space characters and the four ASCII separators U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters, marks and digits, with inner apostrophes and hyphens.
WORD = r"[\p{L}\p{M}\p{N}]++(?:['’-][\p{L}\p{M}\p{N}]++)*+"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` alone removes only U+0020."""
    text = as_column(text)
    # Fast path: most text starts and ends with visible ASCII, and checking that is far cheaper than trimming.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def normalize_string(text: Column | str) -> Column:
    """Strip surrounding whitespace and replace null with the empty string."""
    return coalesce(strip(text), lit(""))


def normalize_lowercase(text: Column | str) -> Column:
    """Normalise and lowercase text for case-insensitive comparison."""
    return lower(normalize_string(text))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only spaces. A tab is not considered blank."""
    return isnull(text) | (trim(text) == "")


def is_present(value: Column | str) -> Column:
    """Check that a value is neither null nor the empty string. Works for string and non-string columns."""
    return isnotnull(value) & (as_column(value).cast("string") != "")


def parse_skills(skills_text: Column | str) -> Column:
    """Parse a comma-separated list into sorted, distinct, lowercase, non-empty entries. Null gives an empty array."""
    entries = transform(
        split(normalize_lowercase(skills_text), ","),
        lambda entry: btrim(entry, lit(WHITESPACE)),
    )
    return sort_array(array_distinct(array_remove(entries, "")))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words, preserving order. Null gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
