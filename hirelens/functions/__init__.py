"""Column expressions shared by the operators. All of them use only built-in Spark functions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its escaped name, since names from headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def array_literal(values: list, element_type: str) -> Column:
    """Pass a large array literal to the JVM in one call; `lit` would make several calls per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
