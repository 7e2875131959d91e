"""DuckDB reference queries for the audits. Tests compare each job's output with its query's."""

from askmill.plans.duckdb_sql import (
    BEST_COMMENTED_QUESTIONS,
    QUESTIONS,
    TOP_BADGE_PER_YEAR,
    TOP_POSTS_BY_PERIOD_VOTES,
    build_row_number_sql,
)

COMPARE_TABLES = """
WITH earlier AS (
    SELECT id, display_name, reputation, location FROM user_snapshots
    WHERE exported_at = (SELECT max(exported_at) FROM user_snapshots)
),
present AS (SELECT id, display_name, reputation, location FROM site_users)
SELECT *, 'left' AS side, count(*) AS surplus
FROM (FROM earlier EXCEPT ALL FROM present) GROUP BY ALL
UNION ALL
SELECT *, 'right', count(*)
FROM (FROM present EXCEPT ALL FROM earlier) GROUP BY ALL
"""

_FOREIGN_KEYS = (
    ("posts", "parent_id", "posts"),
    ("posts", "accepted_answer_id", "posts"),
    ("post_comments", "post_id", "posts"),
    ("votes", "post_id", "posts"),
    ("posts", "owner_user_id", "site_users"),
    ("post_comments", "user_id", "site_users"),
    ("badges", "user_id", "site_users"),
    ("votes", "user_id", "site_users"),
)

REFERENCE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}.{column}' AS link, count(*) AS total_rows,
           count(*) - count(wanted) AS null_rows,
           count(*) FILTER (is_found) AS matched_rows,
           count(wanted) FILTER (NOT is_found) AS orphan_rows,
           count(DISTINCT wanted) FILTER (NOT is_found) AS orphan_keys
    FROM (SELECT {column} AS wanted, {column} IN (SELECT id FROM {target}) AS is_found FROM {table})
    """ for table, column, target in _FOREIGN_KEYS)

_PROFILED_COLUMNS = {
    "posts": "id post_type_id creation_date owner_user_id view_count title comment_count",
    "site_users": "id display_name reputation location",
    "post_comments": "id post_id score",
    "badges": "id name date",
    "votes": "id post_id vote_type_id creation_date",
}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count(cell) AS null_rows, count(DISTINCT cell) AS distinct_values,
           count(DISTINCT cell) FILTER (copies > 1) AS repeated_values,
           coalesce(max(copies), 0) AS top_value_rows
    FROM (
        SELECT {column} AS cell, count({column}) OVER (PARTITION BY {column}) AS copies FROM {table}
    )
    """ for table, columns in _PROFILED_COLUMNS.items() for column in columns.split())

COMMENT_COUNT_DRIFT = """
SELECT *, stored_count - counted_comments AS difference
FROM (
    SELECT posts.id AS post_id, comment_count AS stored_count,
           count(DISTINCT post_comments.id) AS counted_comments
    FROM posts LEFT JOIN post_comments ON post_comments.post_id = posts.id GROUP BY ALL
)
WHERE stored_count IS DISTINCT FROM counted_comments
"""

QUESTION_EXCLUSIONS = f"""
SELECT year, status, count(*) AS questions, sum(view_count)::BIGINT AS total_views
FROM (
    SELECT *, CASE
        WHEN owner_user_id IS NULL THEN 'no_owner'
        WHEN owner_user_id NOT IN (SELECT id FROM site_users) THEN 'unknown_owner'
        WHEN id IN (SELECT post_id FROM post_comments) THEN 'included'
        ELSE 'no_comment'
    END AS status
    FROM {QUESTIONS}
)
GROUP BY ALL
"""

LATE_VOTE_AUDIT = """
SELECT date_trunc('month', day)::DATE AS month, count(*) AS votes,
       count(*) FILTER (lateness > 7) AS late_over_week,
       count(*) FILTER (lateness > 30) AS late_over_month, max(lateness)::INT AS max_days_late
FROM (
    SELECT day, max(day) OVER (ORDER BY id) - day AS lateness
    FROM (SELECT DISTINCT id, creation_date::DATE AS day FROM votes WHERE creation_date IS NOT NULL)
)
GROUP BY ALL
"""

_EVENT_REPORT_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, position::INT AS position, entry.{label} AS label,
           entry.{measure}::DOUBLE AS measure, entry.{key_column}::VARCHAR AS identity, to_json(entry) AS whole
    FROM {build_row_number_sql(sql)}
    """
    for name, key_column, label, measure, sql in [
        ("top_badge_per_year", "name", "name", "max_percentage", TOP_BADGE_PER_YEAR),
        (
            "top_questions_by_comment_score",
            "post_id",
            "title",
            "comments_total_score",
            BEST_COMMENTED_QUESTIONS,
        ),
        (
            "top_posts_by_period_votes",
            "post_id",
            "title",
            "during_covid_votes",
            TOP_POSTS_BY_PERIOD_VOTES,
        ),
    ]
)

REDELIVERY_IMPACT = f"""
WITH comments_once AS (SELECT DISTINCT * FROM post_comments),
badges_once AS (SELECT DISTINCT * FROM badges),
votes_once AS (SELECT DISTINCT * FROM votes),
once AS (
    WITH post_comments AS (FROM comments_once), badges AS (FROM badges_once), votes AS (FROM votes_once)
    {_EVENT_REPORT_ROWS}
)
SELECT published.* EXCLUDE (identity, whole), once.label AS label_once, once.measure AS measure_once,
       published.identity IS DISTINCT FROM once.identity AS is_displaced,
       published.whole <> once.whole AS is_changed
FROM ({_EVENT_REPORT_ROWS}) AS published JOIN once USING (report, position)
"""
