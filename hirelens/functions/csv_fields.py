"""Strict parsing of single CSV records. `from_csv` repairs malformed quoting, which audits need to report."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    when,
)

from hirelens.functions import as_column

# Tokens that represent a missing value in exports.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null")

# RFC 4180: a field is either fully quoted, with inner quotes doubled, or contains no quotes. The quantifiers
# are possessive, so matching takes linear time and constant stack on fields of any length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = f'(?>"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'

# Patterns for multiline records: every line but the last ends inside a quoted field, and every line but the
# first starts inside one.
_ENDS_IN_OPEN_QUOTE = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
MULTILINE_START = rf"\A{_ENDS_IN_OPEN_QUOTE}"
MULTILINE_MIDDLE = rf'\A{_QUOTED_TEXT}(?:\z|",{_ENDS_IN_OPEN_QUOTE})'
MULTILINE_END = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'


def split_fields(line: Column | str) -> Column:
    """Split a record into fields without outer quotes; null if quoting is malformed. Inner quotes stay doubled."""
    line = as_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)
    return when(~line.contains('"'), split(line, ",")).when(line.rlike(_RECORD), fields)


def parse_header_names(header_line: Column | str) -> Column:
    """Parse column names from a header, falling back to a plain comma split if quoting is malformed."""
    return coalesce(split_fields(header_line), split(header_line, ","))


def is_valid_header(header_line: Column | str) -> Column:
    """Check that the header is non-empty and has no duplicate names, ignoring case."""
    names = parse_header_names(lower(header_line))
    return (as_column(header_line) != "") & (array_distinct(names) == names)


def null_if_missing(field: Column) -> Column:
    # `isin` generates code per token, which on wide rows grows too large for the JVM to compile.
    return when(~array_contains(lit(list(NULL_TOKENS)), field), field)


def get_field_by_name(
    name: Column | str, header: Column | str = "header", fields: Column | str = "fields"
) -> Column:
    """Return the `split_fields` element for the first header column called `name`, or null if it is absent."""
    return get(fields, array_position(header, name).cast("int") - 1)


def field_text(field: Column | str) -> Column:
    """Unescape doubled quotes in a `split_fields` element, returning null for a missing value."""
    return replace(null_if_missing(as_column(field)), lit('""'), lit('"'))
