"""Reports on question authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.dates import format_day
from askmill.functions.periods import COVID_PERIODS, PERIOD_NAMES, Periods
from askmill.functions.posts import has_title
from askmill.operators.ranking import best_by, top_k_per_group
from askmill.operators.reshape import pivot_counts
from askmill.operators.running import (
    as_of_join,
    with_row_number,
    compute_value_positions,
)
from askmill.plans import steps


def user_view_ranking(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Rank all known authors by total question views, starting at 1 and breaking ties by id."""
    authors = users.select("id", "display_name").join(
        steps.aggregate_author_totals(posts), "id"
    )
    return with_row_number(authors.orderBy(F.desc("total_views"), "id"))


def top_users_by_views_per_year(
    users: DataFrame, posts: DataFrame, *, limit: int = 10
) -> DataFrame:
    """Return the most viewed known authors for each question creation year."""
    totals = (
        steps.select_dated_questions(posts)
        .groupBy("year", F.col("owner_user_id").alias("id"))
        .agg(F.sum("view_count").alias("total_views"))
    )
    top_authors = top_k_per_group(
        totals.join(users, "id"), limit, ["year"], [F.desc("total_views"), "id"]
    )
    return top_authors.select("year", "position", "id", "display_name", "total_views")


def questions_with_owners(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Join titled questions to their known authors, producing one denormalised table."""
    author_cols = ["display_name", "reputation", "location"]
    titled_questions = steps.select_questions(posts).filter(has_title())
    return steps.with_owners(
        titled_questions, users, *author_cols, hot=steps.find_hot_owner_keys(posts)
    ).select(
        "title",
        format_day("creation_date").alias("date"),
        "post_id",
        F.year("creation_date").alias("year"),
        "view_count",
        F.col("owner_user_id").alias("user_id"),
        *author_cols,
    )


def location_leaders(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate question views by author location, with each location's most viewed author.

    ``place`` is the trimmed, lowercased location. Missing and blank locations are grouped under null.
    """
    normalised_location = F.nullif(F.lower(F.trim("location")), F.lit(""))
    return (
        users.join(steps.aggregate_author_totals(posts), "id")
        .withColumn("place", normalised_location)
        .groupBy("place")
        .agg(
            F.count("*").alias("authors"),
            F.sum("questions").alias("questions"),
            F.sum("total_views").alias("total_views"),
            best_by("id", "total_views").alias("leader_id"),
            F.max("total_views").alias("leader_views"),
        )
    )


def view_concentration(posts: DataFrame) -> DataFrame:
    """Compute, per year, the top 1% of authors' share of question views and the Gini index across authors.

    Both metrics are exact. They are derived from the positions of the distinct totals, so neither a
    large year nor a very common total is ever sorted in a single task.
    """
    totals = (
        steps.select_dated_questions(posts)
        .filter(F.isnotnull("owner_user_id") & (F.col("view_count") > 0))
        .groupBy("year", "owner_user_id")
        .agg(F.sum("view_count").alias("views"))
    )
    views, frequency = F.col("views"), F.col("copies")
    last_position = F.col("last_position")
    num_authors = F.col("group_size")
    cutoff_position = num_authors - F.ceil(num_authors / 100)
    top_frequency = F.greatest(
        F.lit(0), F.least(frequency, last_position - cutoff_position)
    )
    # Sum the Gini weights 2i - n - 1 over the positions i that share this value.
    weight = frequency.cast("decimal(19,0)") * (
        2 * last_position - frequency - num_authors
    )
    total_views = F.sum(views * frequency)
    return (
        compute_value_positions(totals, "year", "views")
        .groupBy("year")
        .agg(
            F.sum(frequency).alias("authors"),
            total_views.alias("total_views"),
            (F.sum(views * top_frequency) / total_views).alias("top_percent_share"),
            (
                F.sum(views * weight).cast("double") / F.sum(frequency) / total_views
            ).alias("gini"),
        )
    )


def author_period_patterns(
    posts: DataFrame, users: DataFrame, *, periods: Periods = COVID_PERIODS
) -> DataFrame:
    """Count the known authors who stopped, started or kept posting across the three periods.

    All post types are included. Posts with a null date or dated after the last period are excluded.
    """
    labelled = posts.withColumn("period", periods.strict_label("creation_date"))
    columns = {period: f"{period}_posts" for period in PERIOD_NAMES}
    counts_per_author = pivot_counts(
        labelled.filter(F.isnotnull("period")),
        ["owner_user_id"],
        F.col("period"),
        columns,
    )
    activity_flags = [
        (F.col(name) > 0).alias(f"posted_{period}") for period, name in columns.items()
    ]
    return (
        counts_per_author.join(steps.select_users_as_owners(users), "owner_user_id")
        .groupBy(*activity_flags)
        .agg(
            F.count("*").alias("authors"),
            *(F.sum(name).alias(name) for name in columns.values()),
        )
    )


def reputation_at_posting(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each question with its author's reputation and location from the latest snapshot as of posting."""
    questions = steps.select_questions(posts).select(
        "post_id", "owner_user_id", "creation_date"
    )
    history = steps.select_users_as_owners(
        snapshots, "exported_at", "reputation", "location"
    ).distinct()
    return as_of_join(
        questions,
        history,
        "owner_user_id",
        at="creation_date",
        since="exported_at",
        spread_by="post_id",
    )
