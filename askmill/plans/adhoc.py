"""Ad hoc SQL queries over the site's tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from askmill.sources.schemas import EXPORT_SOURCES, header_name

POST_PERIOD_VOTES = """
SELECT post.title, CAST(CAST(post.creation_date AS DATE) AS STRING) AS date, counted.*
FROM (
    SELECT post_id,
           count_if(year IS NULL OR year NOT BETWEEN 2019 AND 2022) AS before_covid_votes,
           count_if(year BETWEEN 2019 AND 2021) AS during_covid_votes,
           count_if(year = 2022) AS after_covid_votes,
           count(*) AS votes
    FROM (
        SELECT post_id, year(creation_date) AS year FROM votes WHERE vote_type_id IN (3, 4, 12)
    ) AS selected
    GROUP BY post_id
) AS counted
JOIN posts AS post ON post.id = counted.post_id
"""

# Maps each strftime code to the start and length of its substring in 'yyyy-MM-dd HH:mm:ss'.
_STRFTIME_CODES = {
    "%Y": (1, 4),
    "%m": (6, 2),
    "%d": (9, 2),
    "%H": (12, 2),
    "%M": (15, 2),
    "%S": (18, 2),
}


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``query`` against the named tables, binding any ``:name`` parameters.

    The tables are exposed as CTEs, so they do not shadow catalog tables or views outside this query.
    """
    escaped_query = query.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
    ctes = ", ".join(f"`{name}` AS (TABLE {{{name}}})" for name in tables)
    return spark.sql(
        f"WITH {ctes} ({escaped_query}\n)" if tables else query,
        args=dict(parameters or {}),
        **tables,
    )


def with_export_names(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Rename the main tables and their columns to match the CSV export, such as ``Users.DisplayName``."""
    return {
        source.name: tables[source.table].toDF(
            *map(header_name, tables[source.table].columns)
        )
        for source in EXPORT_SOURCES
        if source.table in tables
    }


def register_strftime(spark: SparkSession) -> None:
    """Register ``strftime(format, time)`` for compatibility with other SQL dialects.

    Supports ``%Y``, ``%m``, ``%d``, ``%H``, ``%M`` and ``%S``, and fails on any other code. As a SQL
    UDF it is inlined into the plan, so it costs no more than the built-in functions it calls.
    """
    body = "pattern"
    for code, (start, length) in _STRFTIME_CODES.items():
        body = f"replace({body}, '{code}', substring(CAST(moment AS STRING), {start}, {length}))"
    has_unknown_code = (
        f"contains(regexp_replace(pattern, '{'|'.join(_STRFTIME_CODES)}', ''), '%')"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, moment TIMESTAMP_NTZ) "
        f"RETURNS STRING RETURN if({has_unknown_code}, raise_error('Unknown strftime code in ' || pattern), {body})"
    )
