"""Reference implementations of the jobs in plain DuckDB SQL.

The queries are in `sql/` next to the jobs. They favour clarity over performance, and the tests compare each job
with its reference query. A few macros, which take column names as arguments, keep the queries readable.
"""

import re
from importlib import resources

_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x1c-\x1f\x85]"

SQL_MACROS = {
    "readable": (
        r"(CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')"
        " AND {0} >= '0001' THEN try_cast({0} AS TIMESTAMP) END)"
    ),
    "stripped": f"regexp_replace(coalesce({{0}}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "elapsed": "date_diff('second', {0}, {1})",
    # Round half away from zero using integer arithmetic, so that ties are detected exactly.
    "rate": "(((2000 * {0} + {1}) // nullif(2 * {1}, 0)) / 1000)",
    "rounded_days": "(sign({0}) * ((abs({0}) + 432 * {1}) // nullif(864 * {1}, 0)) / 100)",
}


def load_sql(name: str, package: str = "hirelens.plans") -> str:
    """Load `sql/<name>.sql` from the package, expanding macros and inlining each `include(other)`."""
    sql = (resources.files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    for macro, template in SQL_MACROS.items():
        sql = re.sub(
            rf"\b{macro}\(([\w., ]+)\)",
            lambda match: template.format(*match[1].split(", ")),
            sql,
        )
    return re.sub(r"\binclude\((\w+)\)", lambda match: f"(\n{load_sql(match[1])})", sql)
