"""The five core reports over tables as they come from the export, and under the export's names.

The tables have columns such as ``OwnerUserId``, and their dates may still be text. A date that cannot
be read counts as missing, further columns are ignored, and options are those of the ``core`` reports.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.literals import parse_as
from askmill.operators.reshape import fan_out, union_tables
from askmill.operators.running import with_row_number
from askmill.plans import core
from askmill.session import run_concurrently
from askmill.sources.export import load_rows
from askmill.sources.schemas import (
    BADGES_CSV,
    COMMENTS_CSV,
    POSTS_CSV,
    TEXT,
    TIME,
    USERS_CSV,
    VOTES_CSV,
    ExportSource,
    header_name,
    build_schema,
)

_VALUE_COLUMNS = {
    "text_value": "string",
    "integer_value": "bigint",
    "fraction_value": "double",
}


def posts_per_year(posts: DataFrame) -> DataFrame:
    """``Year`` and ``TotalNumber``."""
    return _with_export_headers(
        core.posts_per_year(from_export_names(posts, POSTS_CSV))
    )


def top_users_by_views(users: DataFrame, posts: DataFrame, **options) -> DataFrame:
    """``Id``, ``DisplayName`` and ``TotalViews``."""
    users = from_export_names(users, USERS_CSV)
    posts = from_export_names(posts, POSTS_CSV)
    return _with_export_headers(core.top_users_by_views(users, posts, **options))


def top_badge_per_year(badges: DataFrame) -> DataFrame:
    """``Year``, ``Name`` and ``MaxPercentage``."""
    return _with_export_headers(
        core.top_badge_per_year(from_export_names(badges, BADGES_CSV))
    )


def top_questions_by_comment_score(
    comments: DataFrame, posts: DataFrame, users: DataFrame, **options
) -> DataFrame:
    """``Title``, ``CommentCount``, ``ViewCount`` and ``CommentsTotalScore``, and the author's columns."""
    tables = map(
        from_export_names,
        (comments, posts, users),
        (COMMENTS_CSV, POSTS_CSV, USERS_CSV),
    )
    return _with_export_headers(core.top_questions_by_comment_score(*tables, **options))


def top_posts_by_period_votes(
    posts: DataFrame, votes: DataFrame, **options
) -> DataFrame:
    """``Title``, ``Date`` and ``PostId``, the counts from ``BeforeCOVIDVotes`` on, and ``Votes``."""
    posts = from_export_names(posts, POSTS_CSV)
    votes = from_export_names(votes, VOTES_CSV)
    return _with_export_headers(core.top_posts_by_period_votes(posts, votes, **options))


def from_export_names(table: DataFrame, source: ExportSource) -> DataFrame:
    """Those of the source's columns that the table has, under the library's names and types."""
    given, columns = dict(table.dtypes), []
    for name, kind in source.kinds.items():
        if (header := source.header_of(name)) in given:
            value = (
                parse_as(table[header], kind)
                if given[header] == "string"
                else table[header].try_cast(kind)
            )
            columns.append(value.alias(name))
    return table.select(*columns)


def build_raw_table(records: DataFrame, source: ExportSource) -> DataFrame:
    """The required columns of a source's loadable records, under their headers and with dates as text."""
    kinds = {
        field.name: TEXT if field.dataType == TIME else field.dataType
        for field in source.required_only().schema
    }
    return load_rows(records, replace(source, schema=build_schema(kinds))).toDF(
        *map(source.header_of, kinds)
    )


def unpivot_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every cell of the five reports over ``Posts``, ``Users`` and so on, in the column of its type."""
    inputs = {
        posts_per_year: ["Posts"],
        top_users_by_views: ["Users", "Posts"],
        top_badge_per_year: ["Badges"],
        top_questions_by_comment_score: ["Comments", "Posts", "Users"],
        top_posts_by_period_votes: ["Posts", "Votes"],
    }

    def cells(report) -> DataFrame:
        rows = report(*(tables[name] for name in inputs[report]))
        each_column = fan_out(
            _build_cell_columns(name, kind) for name, kind in rows.dtypes
        )
        position = F.col("position").cast("int")
        return with_row_number(rows).select(
            F.lit(report.__name__).alias("report"), position, each_column
        )

    return union_tables(
        run_concurrently(tables["Posts"].sparkSession, cells, list(inputs))
    )


def _build_cell_columns(name: str, own_kind: str) -> dict[str, Column]:
    values = {
        value: F.col(name) if kind == own_kind else F.lit(None)
        for value, kind in _VALUE_COLUMNS.items()
    }
    return {
        "column_name": F.lit(name),
        **{value: values[value].cast(kind) for value, kind in _VALUE_COLUMNS.items()},
    }


def _with_export_headers(report: DataFrame) -> DataFrame:
    return report.toDF(
        *(header_name(name.replace("covid", "COVID")) for name in report.columns)
    )
