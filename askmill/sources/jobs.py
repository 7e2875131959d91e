"""Entry points for the loading jobs. Each job takes a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from askmill.sources import export
from askmill.sources.csv_files import read_records, write_csv
from askmill.sources.extra_columns import compute_column_stats, with_extra_columns
from askmill.sources.inference import infer_column_types
from askmill.sources.loader import load_export
from askmill.sources.schemas import (
    BADGES_CSV,
    COMMENTS_CSV,
    EXPORT_SOURCES,
    POSTS_CSV,
    VOTES_CSV,
)
from askmill.sources.site import Site
from askmill.workspace import make_unique_path, make_unique_name


def load_export_tables(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the five CSV sources into catalog tables and return loaded, rejected and non-null row counts."""
    target = target or make_unique_path(spark, "export")
    records = Site(spark, folder).export_records
    return load_export(records, target, f"{make_unique_name('site')}_").account()


def load_export_all_columns(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load every CSV column, storing non-required ones as strings, and return column statistics."""
    target = target or make_unique_path(spark, "export")
    records = Site(spark, folder).export_records
    sources = with_extra_columns(
        records, [source.required_only() for source in EXPORT_SOURCES]
    )
    return compute_column_stats(
        load_export(records, target, f"{make_unique_name('site')}_", sources=sources)
    )


def load_posts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load exported posts as typed rows, regardless of each file's column order, quoting and formatting."""
    return export.load_rows(
        Site(spark, folder).export_records, POSTS_CSV.required_only()
    )


def load_users_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load exported users as typed rows, each with the number of rows that share its id."""
    return export.load_users_with_copies(Site(spark, folder).export_records)


def load_activity_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load exported comments, badges and votes as typed rows, unioned by column name."""
    sources = [
        source.required_only() for source in (COMMENTS_CSV, BADGES_CSV, VOTES_CSV)
    ]
    return export.load_rows(
        Site(spark, folder).export_records, *sources, keep=["source_table"]
    )


def export_rejects(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return records that are rejected or have an unparseable required value, with the reason."""
    target = target or make_unique_path(spark, "quarantine")
    records = Site(spark, folder).export_records
    invalid_records = export.quarantine_invalid_records(records, target)
    return invalid_records.drop("source_table")


def infer_export_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each exported column from all of its values."""
    return infer_column_types(Site(spark, folder).export_records)


def posts_csv_round_trip(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the posts as CSV files and load them again."""
    target = target or make_unique_path(spark, "posts_csv")
    write_csv(Site(spark, folder).posts.select(*POSTS_CSV.required), target)
    records = read_records(spark, target, source=POSTS_CSV.name)
    return export.load_rows(records, POSTS_CSV.required_only())
