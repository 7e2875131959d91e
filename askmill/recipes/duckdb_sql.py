"""DuckDB reference queries for the recipes. Tests compare each recipe's output with its query's result."""

from askmill.functions.duckdb_sql import SELECTED_VOTES_FILTER, period, timestamp
from askmill.plans.duckdb_sql import (
    AUTHOR_TOTALS,
    BADGE_SHARE_PER_YEAR,
    COMMENT_TOTALS,
    PERIOD_VOTE_COUNTS,
    QUESTIONS,
    SELECTED_VOTES,
    SQL_POST_PERIOD_VOTES,
    STACKED_PERIOD_VOTES,
    TOP_BADGES_WITH_TIES,
    TOP_USERS_BY_VIEWS,
)
from askmill.sources.duckdb_sql import field, build_well_formed_records_sql

TABLE_SINK = "SELECT * FROM badges"

SQL_QUERY = TOP_USERS_BY_VIEWS

DERIVED_TABLE = f"""
SELECT title, post_id, count(DISTINCT [vote_type_id]) AS vote_types, count(*) AS votes
FROM {QUESTIONS} AS question JOIN votes ON post_id = question.id GROUP BY ALL
"""

PROJECT_COLUMNS = "SELECT id, display_name FROM site_users"

RENAME_COLUMNS = "SELECT id AS post_id, title, creation_date AS date FROM posts"

DERIVE_COLUMN = """
SELECT id, post_id, creation_date, year(creation_date)::INT AS year, 'before' AS default_period
FROM votes
"""

REORDER_COLUMNS = SQL_POST_PERIOD_VOTES

FILTER_EQUALS = "SELECT * FROM posts WHERE post_type_id = 1"

FILTER_IN = f"SELECT * FROM votes WHERE {SELECTED_VOTES_FILTER}"

FILTER_NOT_IN = "SELECT id, title FROM posts WHERE length(title) > 0"

FILTER_NOT_NULL = "SELECT id, title FROM posts WHERE title IS NOT NULL"

FILTER_COMPARE_AND = f"""
SELECT post_id, title, count(*) AS during_covid_votes
FROM {SELECTED_VOTES} JOIN posts ON posts.id = post_id
WHERE period = 'during' AND length(title) > 0 GROUP BY ALL
"""

JOIN_SAME_KEY = f"SELECT id, display_name, total_views FROM site_users JOIN {AUTHOR_TOTALS} USING (id)"

JOIN_DIFFERENT_KEYS = f"""
SELECT question.id AS post_id, title, owner_user_id, author.id AS user_id, display_name
FROM {QUESTIONS} AS question JOIN site_users AS author ON author.id = owner_user_id
"""

JOIN_AGGREGATE = f"""
SELECT post_id, title, comments_total_score FROM {QUESTIONS} JOIN {COMMENT_TOTALS} ON post_id = id
"""

JOIN_THREE_WAY = f"""
SELECT post_id, title, comments_total_score, display_name, reputation, location
FROM {QUESTIONS} AS question
JOIN {COMMENT_TOTALS} ON post_id = question.id
JOIN site_users AS author ON author.id = owner_user_id
"""

JOIN_GROUP_TOTALS = (
    f"SELECT year, name, awards, year_awards FROM ({BADGE_SHARE_PER_YEAR})"
)

GROUP_MAX_WITH_TIES = f"SELECT year, name, awards FROM ({TOP_BADGES_WITH_TIES})"

COUNT_BY_KEY = (
    "SELECT year(date)::INT AS year, count(*) AS awards FROM badges GROUP BY ALL"
)

COUNT_BY_KEYS = f"SELECT year, name, awards FROM ({BADGE_SHARE_PER_YEAR})"

SUM_BY_KEY = f"SELECT post_id, comments_total_score FROM {COMMENT_TOTALS}"

MAX_BY_KEY = (
    f"SELECT year, max(share) AS max_share FROM ({BADGE_SHARE_PER_YEAR}) GROUP BY year"
)

ARGMAX_BY_KEY = f"""
SELECT year, first(name ORDER BY awards DESC, name NULLS FIRST) AS name
FROM ({BADGE_SHARE_PER_YEAR}) GROUP BY year
"""

GROUP_WITH_ATTRIBUTE = f"""
SELECT id, display_name, questions, total_views FROM site_users JOIN {AUTHOR_TOTALS} USING (id)
"""

SHARE_OF_GROUP = f"SELECT year, name, share FROM ({BADGE_SHARE_PER_YEAR})"

PIVOT_COUNTS = f"SELECT * EXCLUDE (votes) FROM {PERIOD_VOTE_COUNTS}"

REAGGREGATE = f"""
SELECT post_id, count(DISTINCT period) AS periods, count(*) AS votes
FROM {SELECTED_VOTES} GROUP BY post_id
"""

SORT_BY_KEY = f"SELECT id, total_views FROM {AUTHOR_TOTALS} ORDER BY total_views DESC NULLS LAST, id"

SORT_BY_KEYS = f"""
SELECT post_id, during_covid_votes, votes FROM {PERIOD_VOTE_COUNTS}
ORDER BY during_covid_votes DESC, votes DESC, post_id
"""

TOP_K = f"""
SELECT post_id, comments_total_score FROM {COMMENT_TOTALS} WHERE post_id IS NOT NULL
ORDER BY comments_total_score DESC NULLS LAST, post_id LIMIT 10
"""

FILL_NULL = f"SELECT * EXCLUDE (period, votes) FROM ({STACKED_PERIOD_VOTES})"

UNION_BY_NAME = f"""
SELECT post_id, nullif(before_covid_votes, 0) AS before_covid_votes,
       nullif(during_covid_votes, 0) AS during_covid_votes,
       nullif(after_covid_votes, 0) AS after_covid_votes
FROM ({FILL_NULL})
"""

PARSE_TIMESTAMP = f"""
SELECT file_name, record_no, {field("CreationDate")} AS text, {timestamp("text")} AS creation_date
FROM {build_well_formed_records_sql("Posts")} WHERE list_contains(names, 'CreationDate')
"""

EXTRACT_YEAR = "SELECT id, year(creation_date)::INT AS year FROM posts"

FORMAT_DATE = """
SELECT id, left(creation_date::VARCHAR, 4) AS year, left(creation_date::VARCHAR, 10) AS date
FROM posts
"""

LABEL_PERIOD = f"SELECT id, {period('creation_date')} AS period FROM votes"

CASE_WHEN = (
    f"SELECT post_id, period, votes, during_covid_votes FROM ({STACKED_PERIOD_VOTES})"
)

CAST_TO_STRING = "SELECT id, year(date)::VARCHAR AS year FROM badges"

CAST_TO_INT = f"""
SELECT post_id, votes / periods AS mean_votes, votes // periods AS whole_votes FROM ({REAGGREGATE})
"""

DIVIDE = f"SELECT post_id, during_covid_votes / votes AS during_share FROM {PERIOD_VOTE_COUNTS}"

ADD_COLUMNS = f"SELECT * FROM {PERIOD_VOTE_COUNTS}"
