"""Spark SQL implementations of the five core reports.

The queries are written independently of the DataFrame code in ``core`` and use different techniques,
so matching results validate both. Table names are bound as parameters. Aggregations run before
joins, and the only skew-prone join is structured so that adaptive query execution (AQE) can split it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

POSTS_PER_YEAR = """
SELECT substring(CAST(creation_date AS STRING), 1, 4) AS year, count(*) AS total_number
FROM IDENTIFIER(:posts)
GROUP BY ALL
ORDER BY year NULLS FIRST
"""

TOP_USERS_BY_VIEWS = """
WITH viewed AS (
    SELECT owner_user_id, sum(view_count) AS total_views
    FROM IDENTIFIER(:posts)
    WHERE post_type_id = 1
    GROUP BY ALL
)
SELECT author.id, author.display_name, viewed.total_views
FROM viewed
JOIN IDENTIFIER(:site_users) AS author ON author.id = viewed.owner_user_id
ORDER BY total_views DESC NULLS LAST, id, display_name
LIMIT 10
"""

TOP_BADGE_PER_YEAR = """
WITH awarded AS (
    SELECT substring(CAST(date AS STRING), 1, 4) AS year, name, count(*) AS awards
    FROM IDENTIFIER(:badges)
    WHERE date IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT year, name,
           awards / sum(awards) OVER (PARTITION BY year) AS share,
           row_number() OVER (PARTITION BY year ORDER BY awards DESC, name NULLS FIRST) AS place
    FROM awarded
)
SELECT year, name, share AS max_percentage
FROM placed
WHERE place = 1
ORDER BY year
"""

TOP_QUESTIONS_BY_COMMENT_SCORE = """
WITH scored AS (
    SELECT post_id, sum(score) AS comments_total_score
    FROM IDENTIFIER(:post_comments)
    GROUP BY ALL
)
SELECT question.title, question.comment_count, question.view_count, scored.comments_total_score,
       author.display_name, author.reputation, author.location
FROM scored
JOIN IDENTIFIER(:posts) AS question ON question.id = scored.post_id AND question.post_type_id = 1
JOIN IDENTIFIER(:site_users) AS author ON author.id = question.owner_user_id
ORDER BY comments_total_score DESC NULLS LAST, scored.post_id,
         title, comment_count, view_count, display_name, reputation, location
LIMIT 10
"""

TOP_POSTS_BY_PERIOD_VOTES = """
WITH voted AS (
    SELECT post_id,
           count(*) FILTER (WHERE year(creation_date) BETWEEN 2019 AND 2021) AS during_covid_votes,
           count(*) FILTER (WHERE year(creation_date) = 2022) AS after_covid_votes,
           count(*) AS votes
    FROM IDENTIFIER(:votes)
    WHERE vote_type_id IN (3, 4, 12)
    GROUP BY post_id
    HAVING during_covid_votes > 0
)
SELECT post.title, substring(CAST(post.creation_date AS STRING), 1, 10) AS date, post_id,
       votes - during_covid_votes - after_covid_votes AS before_covid_votes,
       during_covid_votes, after_covid_votes, votes
FROM voted
JOIN IDENTIFIER(:posts) AS post ON post.id = voted.post_id AND length(post.title) > 0
ORDER BY during_covid_votes DESC, votes DESC, post_id, title, date
LIMIT 20
"""


def run_report(
    spark: SparkSession, query: str, table_names: Mapping[str, str]
) -> DataFrame:
    """Run a report query. ``table_names`` maps ``posts``, ``votes``, etc. to table or view names."""
    return spark.sql(query, args=dict(table_names))
