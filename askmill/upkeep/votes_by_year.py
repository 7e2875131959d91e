"""Load overlapping batches of votes into a catalog table partitioned by year."""

import math
from collections import Counter
from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.functions.votes import has_vote_type
from askmill.operators.ranking import top_k_per_group
from askmill.operators.reshape import union_tables
from askmill.session import session_settings, shuffle_partitions
from askmill.sources.catalog import append_to_table, open_partitioned_table

# Sorting this many votes takes about 100 MB.
VOTES_PER_TASK = 1_000_000
# Approximate limit on the duplicates of one vote that may be shuffled to a single task.
MOST_COPIES = 50_000

_ID_BUCKETS = 64
# With one concurrent writer per year, a task does not need to sort its votes before writing.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def insert_new_votes(votes: DataFrame, table: str, folder: str) -> None:
    """Insert the votes that are not yet in ``table``, creating it in ``folder`` if needed.

    Only partitions for the incoming years are read, and only those with new votes are written to.
    Votes are checked against the stored files, so a rerun after a failure adds only missing rows.
    """
    spark = votes.sparkSession
    incoming_votes = _with_year(votes)
    # This also recovers partitions that a failed run wrote but never registered in the catalog.
    open_partitioned_table(spark, table, folder, incoming_votes.schema, "year")

    bucket_sizes = (
        incoming_votes.groupBy("year", _id_bucket().alias("bucket"))
        .agg(F.count("*").alias("rows"))
        .collect()
    )
    years = {size.year for size in bucket_sizes}
    partition_filter = F.col("year").isin([year for year in years if year is not None])
    if None in years:
        partition_filter |= F.isnull("year")
    existing_ids = spark.table(table).filter(partition_filter).select("id")

    total_rows = sum(size.rows for size in bucket_sizes) + existing_ids.count()
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(total_rows / VOTES_PER_TASK)
    )
    new_votes = _with_year(
        _select_new_votes(
            _deduplicate_hot_keys(votes, bucket_sizes), existing_ids, num_partitions
        )
    )
    with session_settings(spark, _WRITE_SETTINGS):
        # Rebalancing avoids small files while still splitting a year too large for one task.
        append_to_table(new_votes.hint("rebalance", "year"), table)


def summarise_votes(incoming_votes: DataFrame, stored_votes: DataFrame) -> DataFrame:
    """Return yearly counts of incoming rows, stored votes, voted posts and votes of the selected types."""
    post_counts = stored_votes.groupBy("year", "post_id").agg(
        F.count("*").alias("votes"), F.count_if(has_vote_type()).alias("selected")
    )
    stored_counts = post_counts.groupBy("year").agg(
        F.sum("votes").alias("stored_rows"),
        F.count("post_id").alias("voted_posts"),
        F.sum("selected").alias("selected_votes"),
    )
    incoming_counts = incoming_votes.groupBy(F.year("creation_date").alias("year")).agg(
        F.count("*").alias("delivered_rows")
    )
    all_counts = union_tables([incoming_counts, stored_counts])
    return all_counts.groupBy("year").agg(
        *(or_zero(F.sum(name)).alias(name) for name in all_counts.columns[1:])
    )


def _with_year(votes: DataFrame) -> DataFrame:
    return votes.withColumn("year", F.year("creation_date"))


def _id_bucket() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(_ID_BUCKETS))


def _deduplicate_hot_keys(votes: DataFrame, bucket_sizes: Sequence[Row]) -> DataFrame:
    """Deduplicate the hash buckets that contain a vote id frequent enough to cause task skew.

    Ids hash evenly across buckets, so a hot key shows up as an outlier in ``bucket_sizes``.
    """
    row_counts = Counter()
    for size in bucket_sizes:
        row_counts[size.bucket] += size.rows
    median_count = median(row_counts[bucket] for bucket in range(_ID_BUCKETS))
    skewed_buckets = [
        bucket
        for bucket in row_counts
        if row_counts[bucket] > median_count + MOST_COPIES
    ]
    if not skewed_buckets:
        return votes
    is_skewed = _id_bucket().isin(skewed_buckets)
    return votes.filter(~is_skewed).unionByName(
        votes.filter(is_skewed).dropDuplicates(["id"])
    )


def _select_new_votes(
    votes: DataFrame, existing_ids: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per id not in ``existing_ids``, using a single sort per partition.

    ``dropDuplicates`` would keep nearly every vote in a hash table, both before and after its shuffle.
    """
    unique_votes = top_k_per_group(
        votes.repartition(num_partitions, "id"), 1, ["id"], ["id"]
    )
    # A left join reuses that shuffle and sort, whereas an anti join would be pushed down and add a sort.
    flagged_votes = unique_votes.join(
        existing_ids.withColumn("is_held", F.lit(True)), "id", "left"
    )
    return flagged_votes.filter(F.isnull("is_held")).select(*votes.columns)
