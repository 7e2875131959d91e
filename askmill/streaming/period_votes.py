"""Streaming vote counts by period for each post with a title."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askmill.functions.periods import COVID_PERIODS, Periods
from askmill.functions.posts import has_title
from askmill.functions.votes import SELECTED_VOTE_TYPES
from askmill.plans.steps import pivot_period_vote_counts, select_post_titles_and_dates
from askmill.sources.store import Store, StoredTable
from askmill.streaming.runner import start_store_sink

POST_VOTES = StoredTable(
    "post_period_votes",
    "post_id BIGINT, title STRING, before_covid_votes BIGINT, during_covid_votes BIGINT,"
    " after_covid_votes BIGINT, votes BIGINT",
    key=["post_id"],
)
TITLES = StoredTable("titles", "post_id BIGINT, title STRING", sorted_by=["post_id"])


def start(
    votes: DataFrame,
    posts: DataFrame,
    folder: str,
    *,
    vote_types: Sequence[int] = SELECTED_VOTE_TYPES,
    periods: Periods = COVID_PERIODS,
    every: str | None = None,
) -> StreamingQuery:
    """Count votes without deduplication, matching the batch report, and upsert the updated counts.

    ``posts`` is static. Titles are joined after aggregation, so the streaming state holds only numbers.
    The first batch stores titles sorted by post ID, and each batch scans only the affected key ranges.
    """
    titles = select_post_titles_and_dates(posts.filter(has_title()))

    def upsert_counts(updated_counts: DataFrame, store: Store) -> None:
        if not store.has(TITLES):
            store.replace(TITLES, titles)
        store.upsert(
            POST_VOTES,
            updated_counts.join(
                store.read_matching(TITLES, updated_counts.select("post_id")), "post_id"
            ),
        )

    counts = pivot_period_vote_counts(votes, vote_types, periods)
    return start_store_sink(
        counts, folder, upsert_counts, output_mode="update", every=every
    )


def result(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current counts for each post with a title and at least one qualifying vote."""
    return Store(spark, folder).read(POST_VOTES)
