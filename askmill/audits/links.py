"""Referential integrity checks for the foreign keys between tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.reshape import union_tables

# Maps each table to the foreign key columns that reference its id.
SITE_FOREIGN_KEYS = {
    "posts": (
        "posts.parent_id",
        "posts.accepted_answer_id",
        "post_comments.post_id",
        "votes.post_id",
    ),
    "site_users": (
        "posts.owner_user_id",
        "post_comments.user_id",
        "badges.user_id",
        "votes.user_id",
    ),
}


def audit_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, tuple[str, ...]] = SITE_FOREIGN_KEYS,
) -> DataFrame:
    """Count null, matched and orphaned rows, and distinct orphaned ids, for each foreign key."""
    return union_tables(
        _audit_referenced_table(tables, target, columns)
        for target, columns in foreign_keys.items()
    )


def _audit_referenced_table(
    tables: Mapping[str, DataFrame], target: str, foreign_keys: tuple[str, ...]
) -> DataFrame:
    """Audit all foreign keys to ``target``, sharing one shuffle to get one row per id for the join."""
    references = union_tables(
        tables[table].select(F.col(column).alias("id"), F.lit(i).alias("slot"))
        for i, (table, column) in enumerate(fk.split(".") for fk in foreign_keys)
    )
    counts_by_id = references.groupBy("id").agg(
        *(
            F.count_if(F.col("slot") == i).alias(f"rows_{i}")
            for i in range(len(foreign_keys))
        )
    )
    joined = counts_by_id.join(
        tables[target].select("id", F.lit(True).alias("found")), "id", "left"
    )
    summaries = joined.agg(
        F.array(
            *(
                _summarise_foreign_key(fk, f"rows_{i}")
                for i, fk in enumerate(foreign_keys)
            )
        )
    )
    return summaries.toDF("links").select(F.inline("links"))


def _summarise_foreign_key(foreign_key: str, count_column: str) -> Column:
    """Aggregate the per-id row counts in ``count_column`` into a struct of foreign key metrics."""
    is_orphan = "id IS NOT NULL AND found IS NULL"
    return F.expr(f"""struct(
        '{foreign_key}' AS link,
        coalesce(sum({count_column}), 0) AS total_rows,
        coalesce(sum({count_column}) FILTER (WHERE id IS NULL), 0) AS null_rows,
        coalesce(sum({count_column}) FILTER (WHERE found), 0) AS matched_rows,
        coalesce(sum({count_column}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
        count_if({is_orphan} AND {count_column} > 0) AS orphan_keys
    )""")
