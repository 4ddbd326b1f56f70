"""Ad hoc SQL queries against the stored tables."""

from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.times import SECONDS_PER_DAY, TIMESTAMP_PATTERN
from hirelens.schemas import STORED_TABLES
from hirelens.sources.store import Store

# The reports' date and time logic, defined as SQL functions that Spark inlines into the query.
SQL_FUNCTIONS = (
    f"""readable_time(text STRING) RETURNS TIMESTAMP_NTZ
        RETURN CASE WHEN text RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast(text AS TIMESTAMP_NTZ) END""",
    f"""days_between(entered STRING, exited STRING) RETURNS DOUBLE
        RETURN cast(readable_time(exited) - readable_time(entered) AS BIGINT) / {SECONDS_PER_DAY}""",
    """week_of_date(day DATE) RETURNS STRING
        RETURN lpad(year(day), 4, '0') || '-' || lpad((dayofyear(day) + 6 - weekday(day)) DIV 7, 2, '0')""",
    """year_week(text STRING) RETURNS STRING
        RETURN week_of_date(cast(readable_time(text) AS DATE))""",
)


def sql_query(spark: SparkSession, store_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query with the five stored tables (by name or alias) and `SQL_FUNCTIONS` registered."""
    store = Store(spark, store_dir)
    for table in STORED_TABLES:
        df = store.read(table)
        for name in table.names:
            df.createOrReplaceTempView(name)
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    return spark.sql(query)


def run_sql_file(spark: SparkSession, store_dir: str, sql_file: Path) -> DataFrame:
    """Run the query in a UTF-8 SQL file against the five stored tables."""
    return sql_query(spark, store_dir, Path(sql_file).read_text(encoding="utf-8-sig"))


def offers_by_week_and_channel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count offers by week and sourcing channel, using the bundled example SQL file."""
    with resources.as_file(
        resources.files(__package__) / "analyst" / "offers_by_week_and_channel.sql"
    ) as sql_file:
        return run_sql_file(spark, store_dir, sql_file)
