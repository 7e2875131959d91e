"""DuckDB reference queries that compute exact results for testing the sketches' error bounds."""

from askmill.plans.duckdb_sql import QUESTIONS, SELECTED_VOTES, USER_ACTIONS

EXACT_ACTIVE_USERS = f"""
WITH actions AS (
    SELECT user_id, creation_date::VARCHAR AS time FROM {USER_ACTIONS}
    WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
)
SELECT 'month', left(time, 7), count(*), count(DISTINCT user_id) FROM actions GROUP BY ALL
UNION ALL SELECT 'year', left(time, 4), count(*), count(DISTINCT user_id) FROM actions GROUP BY ALL
UNION ALL SELECT 'all', 'all', count(*), count(DISTINCT user_id) FROM actions
"""

SORTED_VIEWS_PER_YEAR = f"""
SELECT year, list(view_count ORDER BY view_count) FROM {QUESTIONS}
WHERE year IS NOT NULL AND view_count IS NOT NULL GROUP BY year
"""

EXACT_VOTES_PER_POST = """
SELECT year(creation_date) AS year, post_id, count(*), sum(count(*)) OVER (PARTITION BY year)
FROM votes WHERE post_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY year, post_id
"""

EXACT_PERIOD_OVERLAP = f"""
WITH pairs(a, b) AS (VALUES ('before', 'during'), ('before', 'after'), ('during', 'after'))
SELECT a, b,
       count(DISTINCT post_id) FILTER (period = a) AS posts_a,
       count(DISTINCT post_id) FILTER (period = b) AS posts_b,
       count(DISTINCT post_id) AS posts_either,
       posts_a + posts_b - posts_either AS posts_both
FROM pairs LEFT JOIN {SELECTED_VOTES} ON period IN (a, b) GROUP BY a, b
"""
