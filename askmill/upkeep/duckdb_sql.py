"""DuckDB reference queries that fully recompute each maintenance job's output, for use in tests."""

from askmill.functions.duckdb_sql import SELECTED_VOTES_FILTER
from askmill.plans.duckdb_sql import AUTHOR_TOTALS

STORE_VOTES_BY_YEAR = f"""
SELECT year(creation_date)::INT AS year, count(*) AS delivered_rows,
       count(DISTINCT id) AS stored_rows, count(DISTINCT post_id) AS voted_posts,
       count(DISTINCT id) FILTER ({SELECTED_VOTES_FILTER}) AS selected_votes
FROM votes GROUP BY ALL
"""

MERGE_POST_UPDATES = """
SELECT * EXCLUDE (deletion_date)
FROM (
    SELECT * FROM (FROM posts UNION ALL BY NAME FROM post_updates)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST) = 1
)
WHERE deletion_date IS NULL
"""

REFRESH_USER_VIEW_TOTALS = f"""
SELECT owner_user_id, count(*) AS questions, sum(view_count)::BIGINT AS total_views,
       any_value(earlier.total_views) AS previous_views
FROM ({MERGE_POST_UPDATES}) LEFT JOIN {AUTHOR_TOTALS} AS earlier ON earlier.id = owner_user_id
WHERE post_type_id = 1 AND owner_user_id IS NOT NULL
GROUP BY owner_user_id
"""

USER_HISTORY = """
WITH exports AS (
    SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS number
    FROM (SELECT DISTINCT exported_at FROM user_snapshots)
),
runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY id, display_name, reputation, location ORDER BY number
    ) AS run
    FROM (SELECT DISTINCT * FROM user_snapshots) JOIN exports USING (exported_at)
),
versions AS (
    SELECT id, display_name, reputation, location, run,
           min(exported_at) AS valid_from, max(number) + 1 AS number
    FROM runs GROUP BY ALL
)
SELECT id, valid_from, exported_at AS valid_to, display_name, reputation, location
FROM versions LEFT JOIN exports USING (number)
"""
