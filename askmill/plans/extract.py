"""Sample a small, self-contained extract of a site for development and sharing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.chance import uniform_hash
from askmill.functions.columns import or_zero
from askmill.operators.joins import lookup_join
from askmill.operators.reshape import union_tables
from askmill.plans import steps
from askmill.session import run_concurrently
from askmill.sources.schemas import TABLES
from askmill.sources.site import Site


def write_extract(
    site: Site, output_dir: str, *, share: float = 0.1, seed: int = 0
) -> Site:
    """Sample questions with probability ``share`` and write them and their related rows to a new directory.

    Related rows are the answers, the comments and votes on all sampled posts, the users referenced by
    any of those rows, and their badges. Sampling hashes the seed with the question id, so it is
    deterministic across row orders and retries. Reports run on the extract as they do on the full site.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not at {share}.")
    extract = Site(site.spark, output_dir)

    def write_table(table_name: str, df: DataFrame) -> None:
        df.select(*TABLES[table_name].names).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )

    # Sampling is a function of the question id, so answers can be filtered before the join.
    is_sampled = uniform_hash("post_id", seed) < share
    questions = steps.select_questions(site.posts).filter(is_sampled)
    answers = lookup_join(
        steps.select_answers(site.posts).filter(is_sampled),
        questions.select("post_id"),
        ["post_id"],
        spread_by=["answer_id"],
        how="semi",
    )
    write_table(
        "posts",
        questions.withColumnRenamed("post_id", "id").unionByName(
            answers.withColumnsRenamed({"answer_id": "id", "post_id": "parent_id"})
        ),
    )

    def write_post_events(table_name: str) -> None:
        post_ids = extract.posts.select(F.col("id").alias("post_id"))
        write_table(
            table_name,
            lookup_join(
                site.table(table_name),
                post_ids,
                ["post_id"],
                spread_by=["id"],
                how="semi",
            ),
        )

    run_concurrently(site.spark, write_post_events, ["post_comments", "votes"])

    referenced_user_ids = union_tables(
        [
            extract.posts.select(F.col("owner_user_id").alias("id")),
            extract.comments.select(F.col("user_id").alias("id")),
            extract.votes.select(F.col("user_id").alias("id")),
        ]
    )
    write_table(
        "site_users", site.users.join(referenced_user_ids.distinct(), "id", "semi")
    )
    user_ids = extract.users.select(F.col("id").alias("user_id"))
    write_table(
        "badges",
        lookup_join(site.badges, user_ids, ["user_id"], spread_by=["id"], how="semi"),
    )
    return extract


def thread_sizes(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Count each question's answers, and the comment and vote rows on the question and its answers."""

    def count_per_post(events: DataFrame, count_col: str) -> DataFrame:
        return events.groupBy(F.col("post_id").alias("id")).agg(
            F.count("*").alias(count_col)
        )

    return (
        steps.map_posts_to_questions(posts)
        .join(count_per_post(comments, "comment_rows"), "id", "left")
        .join(count_per_post(votes, "vote_rows"), "id", "left")
        .groupBy("question_id")
        .agg(
            F.count_if(~F.col("is_question")).alias("answers"),
            or_zero(F.sum("comment_rows")).alias("comment_rows"),
            or_zero(F.sum("vote_rows")).alias("vote_rows"),
            F.bool_or("is_question").alias("has_question"),
        )
        .filter("has_question")
        .drop("has_question")
    )
