"""Audit job entry points. Each job reads a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.audits import coverage, lateness, redeliveries
from askmill.audits.links import audit_foreign_keys
from askmill.audits.profile import profile_columns
from askmill.operators import compare
from askmill.sources.schemas import USERS_CSV
from askmill.sources.site import Site


def compare_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences between the latest user snapshot (left) and the current users."""
    site = Site(spark, folder)
    latest_export_time = site.user_snapshots.agg(F.max("exported_at")).scalar()
    latest_snapshot = site.user_snapshots.filter(
        F.col("exported_at") == latest_export_time
    )
    columns = USERS_CSV.required
    return compare.compare_tables(
        latest_snapshot.select(*columns), site.users.select(*columns)
    ).differences()


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows an inner join would drop for each foreign key in the five main tables."""
    return audit_foreign_keys(Site(spark, folder).main_tables())


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, cardinality, duplicates and skew for ids and the columns the reports use."""
    return profile_columns(Site(spark, folder).main_tables())


def comment_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return posts whose stored comment count does not match the exported comments."""
    site = Site(spark, folder)
    return coverage.comment_count_drift(site.posts, site.comments)


def question_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the questions and views excluded from the two author reports, by year and reason."""
    site = Site(spark, folder)
    return coverage.question_exclusions(site.posts, site.users, site.comments)


def late_vote_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the votes in each month that arrived more than a week or a month late."""
    return lateness.late_vote_audit(Site(spark, folder).votes)


def redelivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the core report rows that would change if redelivered events were deduplicated."""
    return redeliveries.redelivery_impact(Site(spark, folder).main_tables())
