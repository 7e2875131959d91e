"""DuckDB reference queries over full tables, used in tests to verify each stream's final output."""

from askmill.plans.duckdb_sql import QUESTIONS, SQL_POST_PERIOD_VOTES

_COMMENTS_ONCE = "(SELECT DISTINCT * FROM post_comments)"

STREAM_TOP_BADGE_PER_YEAR = """
SELECT *, awards / sum(awards) OVER (PARTITION BY year) AS max_percentage
FROM (
    SELECT left(date::VARCHAR, 4) AS year, name, count(DISTINCT id) AS awards
    FROM badges WHERE date IS NOT NULL GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY year ORDER BY awards DESC, name NULLS FIRST) = 1
"""

STREAM_POST_PERIOD_VOTES = f"""
SELECT post_id, title, before_covid_votes, during_covid_votes, after_covid_votes, votes
FROM ({SQL_POST_PERIOD_VOTES}) WHERE title <> ''
"""

STREAM_COMMENT_SCORE_LEADERS = f"""
SELECT (row_number() OVER (ORDER BY comments_total_score DESC NULLS LAST, post_id))::INT
           AS position, *
FROM (
    SELECT post_id, title, sum(remark.score)::BIGINT AS comments_total_score, display_name
    FROM {_COMMENTS_ONCE} AS remark
    JOIN {QUESTIONS} AS question ON question.id = post_id
    JOIN site_users AS author ON author.id = owner_user_id
    GROUP BY ALL
)
QUALIFY position <= 10
"""

# The late vote count depends on micro-batch boundaries, so that column is omitted.
DAILY_VOTE_TOTALS = """
SELECT creation_date::DATE AS day, vote_type_id, count(DISTINCT id) AS votes
FROM votes WHERE creation_date IS NOT NULL GROUP BY ALL
"""

STREAM_POST_STATE = """
SELECT id, count(DISTINCT exported_at) AS versions, max(exported_at) AS exported_at,
       last(title ORDER BY version.exported_at) AS title,
       last(view_count ORDER BY version.exported_at) AS view_count,
       last(deletion_date ORDER BY version.exported_at) IS NOT NULL AS is_deleted,
       last(version.view_count ORDER BY version.exported_at)
       - first(version.view_count ORDER BY version.exported_at) AS views_gained
FROM post_updates AS version GROUP BY id
"""

STREAM_EARLY_COMMENTS = f"""
SELECT remark.id AS comment_id, post_id, owner_user_id, remark.score,
       (epoch_us(remark.creation_date) - epoch_us(question.creation_date)) // 1000000
           AS delay_seconds
FROM {_COMMENTS_ONCE} AS remark JOIN {QUESTIONS} AS question ON question.id = post_id
WHERE remark.creation_date >= question.creation_date AND delay_seconds < 86400
"""

STREAM_COMMENT_SESSIONS = f"""
WITH marked AS (
    SELECT *, creation_date > lag(creation_date) OVER (
        PARTITION BY user_id ORDER BY creation_date
    ) + INTERVAL 30 MINUTE AS opens
    FROM {_COMMENTS_ONCE} WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
)
SELECT user_id, min(creation_date) AS session_start, max(creation_date) AS session_end,
       count(*) AS comment_rows, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY creation_date) AS number
    FROM marked
)
GROUP BY user_id, number
"""
