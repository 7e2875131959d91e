"""Track the most awarded badge per year from a stream of awards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askmill.plans.core import select_top_badge_per_year
from askmill.plans.steps import count_badges_per_year
from askmill.sources.store import Store, StoredTable
from askmill.streaming.runner import deduplicate_stream, start_store_sink

REPORT = StoredTable(
    "top_badges", "year STRING, name STRING, awards BIGINT, max_percentage DOUBLE"
)


def start(
    badges: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts deduplicated awards, including late ones, and overwrites the report."""
    awards = deduplicate_stream(
        badges.filter(F.isnotnull("date")).select("id", "name", "date")
    )

    def replace_report(counts: DataFrame, store: Store) -> None:
        store.replace(REPORT, select_top_badge_per_year(counts))

    return start_store_sink(
        count_badges_per_year(awards),
        folder,
        replace_report,
        output_mode="complete",
        every=every,
    )


def result(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's current top badge, with its award count and share of the year's awards."""
    return Store(spark, folder).read(REPORT)
