"""Impact of redelivered events on the core reports, which do not deduplicate them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.reshape import union_tables
from askmill.operators.running import with_row_number
from askmill.plans import core
from askmill.plans.checked import CORE_REPORTS, CoreReport
from askmill.session import run_concurrently

REDELIVERED_TABLES = ("post_comments", "badges", "votes")

# Maps each report that counts events to the function that builds its rows and their key column.
_KEYED_REPORTS = {
    core.top_badge_per_year: (core.top_badge_per_year, "name"),
    core.top_questions_by_comment_score: (core.best_commented_questions, "post_id"),
    core.top_posts_by_period_votes: (core.top_posts_by_period_votes, "post_id"),
}


def redelivery_impact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the core reports that count events, row by row, with and without deduplication by id.

    ``is_displaced`` flags positions that a different badge or post would occupy, even one with the
    same title. ``is_changed`` flags those and any position where a report column would differ.
    """
    deduplicated_tables = {
        **tables,
        **{name: tables[name].dropDuplicates(["id"]) for name in REDELIVERED_TABLES},
    }

    def compare_report(report: CoreReport) -> DataFrame:
        build_report, key_column = _KEYED_REPORTS[report.operations]
        published, deduplicated = (
            with_row_number(
                build_report(*(source[name] for name in report.tables)).select(
                    F.struct("*").alias(side)
                )
            )
            for side, source in [("published", tables), ("once", deduplicated_tables)]
        )
        return published.join(deduplicated, "position").select(
            F.lit(report.name).alias("report"),
            F.col("position").cast("int"),
            *_summary_columns(report, F.col("published"), ""),
            *_summary_columns(report, F.col("once"), "_once"),
            (~F.equal_null(f"published.{key_column}", f"once.{key_column}")).alias(
                "is_displaced"
            ),
            (F.col("published") != F.col("once")).alias("is_changed"),
        )

    affected_reports = [
        report for report in CORE_REPORTS if report.operations in _KEYED_REPORTS
    ]
    return union_tables(
        run_concurrently(tables["posts"].sparkSession, compare_report, affected_reports)
    )


def _summary_columns(report: CoreReport, row: Column, suffix: str) -> list[Column]:
    return [
        row[report.label].alias(f"label{suffix}"),
        row[report.measure].cast("double").alias(f"measure{suffix}"),
    ]
