"""End-to-end pipeline: load CSV files, run the five core reports and validate each against its SQL version."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators.compare import compare_tables
from askmill.operators.reshape import union_tables
from askmill.plans import core, core_sql
from askmill.session import run_concurrently
from askmill.sources.csv_files import read_records
from askmill.sources.export_files import CSV_EXTENSIONS, ExportGaps, find_gaps
from askmill.sources.loader import load_export

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CoreReport:
    """A report's DataFrame and SQL implementations, input tables, and two summary columns."""

    operations: Callable[..., DataFrame]
    sql: str
    tables: tuple[str, ...]
    label: str
    measure: str

    @property
    def name(self) -> str:
        return self.operations.__name__

    def summary(self, numbered_df: DataFrame) -> DataFrame:
        """Project the report's numbered rows to ``report``, ``position``, ``label`` and ``measure``."""
        return numbered_df.select(
            F.lit(self.name).alias("report"),
            F.col("position").cast("int"),
            F.col(self.label).alias("label"),
            F.col(self.measure).cast("double").alias("measure"),
        )


CORE_REPORTS = (
    CoreReport(
        core.posts_per_year,
        core_sql.POSTS_PER_YEAR,
        tables=("posts",),
        label="year",
        measure="total_number",
    ),
    CoreReport(
        core.top_users_by_views,
        core_sql.TOP_USERS_BY_VIEWS,
        tables=("site_users", "posts"),
        label="display_name",
        measure="total_views",
    ),
    CoreReport(
        core.top_badge_per_year,
        core_sql.TOP_BADGE_PER_YEAR,
        tables=("badges",),
        label="name",
        measure="max_percentage",
    ),
    CoreReport(
        core.top_questions_by_comment_score,
        core_sql.TOP_QUESTIONS_BY_COMMENT_SCORE,
        tables=("post_comments", "posts", "site_users"),
        label="title",
        measure="comments_total_score",
    ),
    CoreReport(
        core.top_posts_by_period_votes,
        core_sql.TOP_POSTS_BY_PERIOD_VOTES,
        tables=("posts", "votes"),
        label="title",
        measure="during_covid_votes",
    ),
)


@dataclass(frozen=True)
class CheckedReports:
    """Report summary rows and the names of the reports that failed validation, including empty ones.

    Each row has ``report``, ``position``, ``label``, ``measure`` and ``forms_agree``, which is true when
    the whole report's DataFrame and SQL results match in columns, types, rows and order. When the
    input is loaded from files, ``gaps`` lists the sources with no files and the files that were skipped.
    """

    rows: DataFrame
    mismatched: list[str]
    gaps: ExportGaps | None = None


def load_export_and_validate_reports(
    spark: SparkSession,
    csv_dir: str,
    location: str,
    prefix: str = "",
    extensions: Sequence[str] = CSV_EXTENSIONS,
) -> CheckedReports:
    """Load a directory of CSV files into named tables under ``location`` and validate the reports."""
    if gaps := find_gaps(spark, csv_dir, extensions):
        log.error("%s is not a complete export. %s", csv_dir, gaps)
    load_result = load_export(
        read_records(spark, csv_dir, endings=extensions), location, prefix
    )
    return replace(validate_reports(spark, load_result.names), gaps=gaps)


def validate_reports(
    spark: SparkSession,
    table_names: Mapping[str, str],
    reports: Sequence[CoreReport] = CORE_REPORTS,
) -> CheckedReports:
    """Run each report's DataFrame and SQL implementations on the named tables and log any differences."""

    def validate_report(report: CoreReport) -> tuple[DataFrame, bool]:
        comparison = compare_tables(
            report.operations(
                *(spark.table(table_names[table]) for table in report.tables)
            ),
            core_sql.run_report(spark, report.sql, table_names),
            ordered=True,
        )
        is_match = comparison.is_equal()
        if not is_match:
            # Safe to collect: a report's row count is bounded by its limit or by the number of years.
            mismatch = (
                comparison.schema_mismatches or comparison.differences().collect()
            )
            log.error(
                "%s: operations (left) and SQL (right) differ: %s",
                report.name,
                mismatch,
            )
        return (
            report.summary(comparison.left).withColumn("forms_agree", F.lit(is_match)),
            is_match,
        )

    # The reports are independent, so one report's small final stages can overlap with another's scans.
    summaries, match_flags = zip(*run_concurrently(spark, validate_report, reports))
    mismatched = [
        report.name for report, is_match in zip(reports, match_flags) if not is_match
    ]
    return CheckedReports(union_tables(summaries), mismatched)
