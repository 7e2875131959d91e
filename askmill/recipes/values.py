"""Recipes for row-level column expressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions import literals
from askmill.functions.dates import format_day, format_year
from askmill.functions.periods import COVID_PERIODS, DURING
from askmill.plans import steps
from askmill.recipes.ordering import union_by_name
from askmill.sources.export import RECORD_KEY, load_rows
from askmill.sources.schemas import POSTS_CSV, TEXT, ExportSource, build_schema
from askmill.sources.site import Site


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported post's raw creation date and its parsed timestamp (null if invalid)."""
    raw_dates = _read_raw_posts_column(Site(spark, folder), "creation_date")
    return raw_dates.withColumn(
        "creation_date", literals.parse_timestamp(F.col("text"))
    )


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each post's creation year as an integer."""
    return Site(spark, folder).posts.select("id", F.year("creation_date").alias("year"))


def format_date(spark: SparkSession, folder: str) -> DataFrame:
    """Format each post's creation timestamp as year and date strings."""
    year = format_year(F.year("creation_date"))
    date = format_day("creation_date")
    return Site(spark, folder).posts.select(
        "id", year.alias("year"), date.alias("date")
    )


def label_period(spark: SparkSession, folder: str) -> DataFrame:
    """Label each vote with its period, falling back to the default period."""
    return Site(spark, folder).votes.select(
        "id", COVID_PERIODS.label("creation_date").alias("period")
    )


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """Add a conditional column holding the post's vote count if the period is ``during``, otherwise 0."""
    counts = steps.count_votes_per_post_and_period(Site(spark, folder).votes)
    during_votes = F.when(F.col("period") == DURING, F.col("votes")).otherwise(0)
    return counts.withColumn("during_covid_votes", during_votes)


def fill_null(spark: SparkSession, folder: str) -> DataFrame:
    """Replace nulls with 0 in the union of the per-period vote counts."""
    return union_by_name(spark, folder).fillna(0)


def cast_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each badge's year from integer to string."""
    return Site(spark, folder).badges.select(
        "id", F.year("date").cast("string").alias("year")
    )


def cast_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each voted post's mean selected votes per active period and truncate it to an integer."""
    period_counts = steps.count_votes_per_post_and_period(Site(spark, folder).votes)
    means = period_counts.groupBy("post_id").agg(F.avg("votes").alias("mean_votes"))
    return means.withColumn("whole_votes", F.col("mean_votes").cast("bigint"))


def divide(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ``during`` period's share of each post's selected votes using floating-point division."""
    counts = steps.pivot_period_vote_counts(Site(spark, folder).votes)
    return counts.select(
        "post_id", (F.col("during_covid_votes") / F.col("votes")).alias("during_share")
    )


def add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's three per-period vote counts and their row-wise sum."""
    counts = steps.pivot_period_vote_counts(Site(spark, folder).votes).drop("votes")
    before_votes, during_votes, after_votes = map(
        F.col, steps.PERIOD_VOTE_COLUMNS.values()
    )
    return counts.withColumn("votes", before_votes + during_votes + after_votes)


def _read_raw_posts_column(site: Site, column: str) -> DataFrame:
    """Read one column of the posts CSV files as unparsed ``text``, with file name and record number."""
    source = ExportSource(
        POSTS_CSV.name, POSTS_CSV.table, build_schema({column: TEXT}), (column,)
    )
    return load_rows(site.export_records, source, keep=RECORD_KEY).withColumnRenamed(
        column, "text"
    )
