"""DuckDB reference queries for the batch reports. Tests compare each job's output with its query's.

The queries favor simplicity over scalability, to provide an independent check of the jobs' logic.
"""

from askmill.functions.duckdb_sql import SELECTED_VOTES_FILTER, TAGS_EXPR, period
from askmill.sources.duckdb_sql import EXPORTED_TABLES

QUESTIONS = (
    "(SELECT *, year(creation_date)::INT AS year FROM posts WHERE post_type_id = 1)"
)
ANSWERS = "(SELECT * FROM posts WHERE post_type_id = 2)"

AUTHOR_TOTALS = f"""(
    SELECT owner_user_id AS id, count(*) AS questions, sum(view_count)::BIGINT AS total_views
    FROM {QUESTIONS} WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
)"""

COMMENT_TOTALS = """(
    SELECT post_id, count(*) AS comment_rows, sum(score)::BIGINT AS comments_total_score,
           max(score) AS best_comment_score
    FROM post_comments GROUP BY ALL
)"""

SELECTED_VOTES = f"""(
    SELECT *, {period("creation_date")} AS period
    FROM votes WHERE {SELECTED_VOTES_FILTER} AND post_id IS NOT NULL
)"""

PERIOD_VOTE_COUNTS = f"""(
    SELECT post_id,
           count(*) FILTER (period = 'before') AS before_covid_votes,
           count(*) FILTER (period = 'during') AS during_covid_votes,
           count(*) FILTER (period = 'after') AS after_covid_votes,
           count(*) AS votes
    FROM {SELECTED_VOTES} GROUP BY ALL
)"""

POSTS_PER_YEAR = """
SELECT left(creation_date::VARCHAR, 4) AS year, count(*) AS total_number
FROM posts GROUP BY ALL ORDER BY year NULLS FIRST
"""

USER_VIEW_RANKING = f"""
SELECT row_number() OVER (ORDER BY total_views DESC NULLS LAST, id, display_name NULLS FIRST)
           AS position,
       id, display_name, questions, total_views
FROM {AUTHOR_TOTALS} JOIN site_users USING (id)
ORDER BY position
"""

TOP_USERS_BY_VIEWS = f"""
SELECT id, display_name, total_views
FROM ({USER_VIEW_RANKING}) WHERE position <= 10 ORDER BY position
"""

BADGE_SHARE_PER_YEAR = """
SELECT *, (sum(awards) OVER (PARTITION BY year))::BIGINT AS year_awards,
       awards / year_awards AS share
FROM (
    SELECT year(date)::INT AS year, name, count(*) AS awards
    FROM badges WHERE date IS NOT NULL GROUP BY ALL
)
"""

TOP_BADGE_PER_YEAR = f"""
SELECT printf('%04d', year) AS year, name, share AS max_percentage
FROM ({BADGE_SHARE_PER_YEAR})
QUALIFY row_number() OVER (PARTITION BY year ORDER BY awards DESC, name NULLS FIRST) = 1
ORDER BY year
"""

BEST_COMMENTED_QUESTIONS = f"""
SELECT post_id, title, comment_count, view_count, comments_total_score, display_name, reputation, location
FROM {QUESTIONS} AS question
JOIN {COMMENT_TOTALS} ON post_id = question.id
JOIN site_users AS author ON author.id = owner_user_id
ORDER BY comments_total_score DESC NULLS LAST, post_id,
         title NULLS FIRST, comment_count NULLS FIRST, view_count NULLS FIRST,
         display_name NULLS FIRST, reputation NULLS FIRST, location NULLS FIRST
LIMIT 10
"""

TOP_QUESTIONS_BY_COMMENT_SCORE = (
    f"SELECT * EXCLUDE (post_id) FROM ({BEST_COMMENTED_QUESTIONS})"
)

SQL_POST_PERIOD_VOTES = f"""
SELECT title, creation_date::DATE::VARCHAR AS date, counts.*
FROM {PERIOD_VOTE_COUNTS} AS counts JOIN posts ON id = post_id
"""

TOP_POSTS_BY_PERIOD_VOTES = f"""
SELECT * FROM ({SQL_POST_PERIOD_VOTES})
WHERE length(title) > 0 AND during_covid_votes > 0
ORDER BY during_covid_votes DESC, votes DESC, post_id, title, date NULLS FIRST
LIMIT 20
"""

TOP_USERS_BY_VIEWS_PER_YEAR = f"""
SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY total_views DESC NULLS LAST, id))::INT
           AS position,
       id, display_name, total_views
FROM (
    SELECT year, author.id, display_name, sum(view_count)::BIGINT AS total_views
    FROM {QUESTIONS} JOIN site_users AS author ON author.id = owner_user_id
    WHERE year IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
"""

QUESTIONS_WITH_OWNERS = f"""
SELECT title, question.creation_date::DATE::VARCHAR AS date, question.id AS post_id, year,
       view_count, author.id AS user_id, display_name, reputation, location
FROM {QUESTIONS} AS question JOIN site_users AS author ON author.id = owner_user_id
WHERE title <> ''
"""

LOCATION_LEADERS = f"""
SELECT nullif(lower(trim(location, ' ')), '') AS place, count(*) AS authors,
       sum(questions)::BIGINT AS questions, sum(total_views)::BIGINT AS total_views,
       first(id ORDER BY totals.total_views DESC NULLS LAST, id) AS leader_id,
       first(totals.total_views ORDER BY totals.total_views DESC NULLS LAST, id) AS leader_views
FROM {AUTHOR_TOTALS} AS totals JOIN site_users USING (id)
GROUP BY place
"""

VIEW_CONCENTRATION = f"""
WITH sums AS (
    SELECT year, owner_user_id, sum(view_count) AS x FROM {QUESTIONS}
    WHERE year IS NOT NULL AND owner_user_id IS NOT NULL AND view_count > 0 GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY x) AS i,
           count(*) OVER (PARTITION BY year) AS n
    FROM sums
)
SELECT year, n AS authors, sum(x)::BIGINT AS total_views,
       sum(x) FILTER (i > n - ceil(n / 100)) / sum(x) AS top_percent_share,
       sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
FROM placed GROUP BY year, n
"""

AUTHOR_PERIOD_PATTERNS = """
SELECT early > 0 AS posted_before, middle > 0 AS posted_during, late > 0 AS posted_after,
       count(*) AS authors, sum(early)::BIGINT AS before_posts,
       sum(middle)::BIGINT AS during_posts, sum(late)::BIGINT AS after_posts
FROM (
    SELECT count(*) FILTER (year(creation_date) <= 2018) AS early,
           count(*) FILTER (year(creation_date) BETWEEN 2019 AND 2021) AS middle,
           count(*) FILTER (year(creation_date) = 2022) AS late
    FROM posts
    WHERE year(creation_date) <= 2022 AND owner_user_id IN (SELECT id FROM site_users)
    GROUP BY owner_user_id
)
GROUP BY ALL
"""

REPUTATION_AT_POSTING = f"""
SELECT question.id AS post_id, owner_user_id, creation_date, exported_at, reputation, location
FROM {QUESTIONS} AS question
LEFT JOIN user_snapshots AS snapshot ON snapshot.id = owner_user_id AND exported_at <= creation_date
QUALIFY row_number() OVER (PARTITION BY question.id ORDER BY exported_at DESC) = 1
"""

TOP_BADGES_WITH_TIES = f"""
SELECT year, name, awards, share, count(*) OVER (PARTITION BY year) AS tied_names
FROM (SELECT * FROM ({BADGE_SHARE_PER_YEAR}) QUALIFY awards = max(awards) OVER (PARTITION BY year))
"""

BADGE_RANK_CHANGES = f"""
WITH ranked AS (
    SELECT year, name, awards,
           (rank() OVER (PARTITION BY year ORDER BY awards DESC))::INT AS year_rank
    FROM ({BADGE_SHARE_PER_YEAR}) WHERE name IS NOT NULL
)
SELECT ranked.*, earlier.year_rank AS previous_rank,
       earlier.year_rank - ranked.year_rank AS places_gained
FROM ranked
LEFT JOIN ranked AS earlier ON earlier.name = ranked.name AND earlier.year = ranked.year - 1
"""

POSTING_AROUND_BADGES = """
WITH counted AS (
    SELECT award.id, name,
           count(*) FILTER (creation_date < date) AS earlier,
           count(*) FILTER (creation_date >= date) AS later
    FROM (SELECT DISTINCT * FROM badges WHERE user_id IS NOT NULL AND date IS NOT NULL) AS award
    LEFT JOIN posts ON owner_user_id = user_id
        AND creation_date >= date - INTERVAL 30 DAY AND creation_date < date + INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT name, count(*) AS awards, sum(earlier)::BIGINT AS posts_before,
       sum(later)::BIGINT AS posts_after, count(*) FILTER (later > earlier) AS awards_with_rise
FROM counted GROUP BY name
"""

TOP_TAGS_PER_YEAR = f"""
WITH uses AS (
    SELECT year, tag, count(*) AS questions
    FROM (SELECT year, unnest({TAGS_EXPR}) AS tag FROM {QUESTIONS}) GROUP BY ALL
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY questions DESC, tag))::INT AS position,
       tag, questions, questions / asked AS share
FROM uses JOIN (SELECT year, count(*) AS asked FROM {QUESTIONS} GROUP BY ALL) USING (year)
QUALIFY position <= 10
"""

TOP_QUESTIONS_PER_TAG = f"""
SELECT tag,
       (row_number() OVER (
           PARTITION BY tag ORDER BY comments_total_score DESC NULLS LAST, post_id
       ))::INT AS position,
       post_id, title, comments_total_score, display_name
FROM (SELECT *, unnest({TAGS_EXPR}) AS tag FROM {QUESTIONS}) AS question
JOIN {COMMENT_TOTALS} ON post_id = question.id
JOIN site_users AS author ON author.id = owner_user_id
QUALIFY position <= 10
"""

TAG_PERIOD_VOTES = f"""
WITH members AS (
    SELECT id AS post_id, tags FROM {QUESTIONS}
    UNION ALL
    SELECT answer.id, question.tags
    FROM {ANSWERS} AS answer JOIN {QUESTIONS} AS question ON question.id = answer.parent_id
)
SELECT tag, {period("creation_date")} AS period, count(*) AS all_votes,
       count(*) FILTER ({SELECTED_VOTES_FILTER}) AS selected_votes,
       count(*) FILTER ({SELECTED_VOTES_FILTER}) / count(*) AS selected_share
FROM (SELECT post_id, unnest({TAGS_EXPR}) AS tag FROM members) JOIN votes USING (post_id)
GROUP BY ALL
"""

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE tagged AS (SELECT id, unnest({TAGS_EXPR}) AS tag FROM {QUESTIONS}),
subsets AS (
    SELECT id, tag AS last_tag, '<' || tag || '>' AS tag_set, 1 AS set_size FROM tagged
    UNION ALL
    SELECT id, tag, tag_set || '<' || tag || '>', set_size + 1
    FROM subsets JOIN tagged USING (id) WHERE tag > last_tag
)
SELECT tag_set, set_size, count(*) AS questions,
       count(*) / (SELECT count(DISTINCT id) FROM tagged) AS support
FROM subsets WHERE set_size >= 2 GROUP BY tag_set, set_size
HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT count(DISTINCT id) FROM tagged)
"""

POST_COMMENT_TOTALS = f"""
SELECT post_id, post_type_id, title, comment_rows, comments_total_score, best_comment_score
FROM {COMMENT_TOTALS} JOIN posts ON id = post_id
"""

TOP_COMMENTS_PER_POST = """
SELECT post_id,
       (row_number() OVER (PARTITION BY post_id ORDER BY score DESC NULLS LAST, id))::INT
           AS position,
       id AS comment_id, score, user_id, text,
       (sum(score) OVER (PARTITION BY post_id))::BIGINT AS post_total_score
FROM (SELECT DISTINCT * FROM post_comments WHERE post_id IS NOT NULL)
QUALIFY position <= 3
"""

BEST_ANSWER_PER_QUESTION = f"""
WITH judged AS (
    SELECT parent_id, answer.id,
           count(DISTINCT votes.id) FILTER (vote_type_id = 2)
           - count(DISTINCT votes.id) FILTER (vote_type_id = 3) AS net
    FROM {ANSWERS} AS answer LEFT JOIN votes ON post_id = answer.id GROUP BY ALL
)
SELECT question.id AS question_id, count(*) AS answers,
       first(judged.id ORDER BY net DESC, judged.id) AS best_answer_id, max(net) AS best_net_votes,
       max(net) FILTER (judged.id = accepted_answer_id) AS accepted_net_votes,
       accepted_net_votes = best_net_votes AS accepted_is_best
FROM {QUESTIONS} AS question JOIN judged ON judged.parent_id = question.id
GROUP BY question.id
"""

FIRST_ANSWER_TIMES = f"""
WITH waits AS (
    SELECT question.id, year,
           min(epoch_us(answer.creation_date) - epoch_us(question.creation_date)) // 1000000 AS wait
    FROM {QUESTIONS} AS question
    LEFT JOIN {ANSWERS} AS answer
        ON answer.parent_id = question.id AND answer.creation_date >= question.creation_date
    WHERE year IS NOT NULL GROUP BY ALL
)
SELECT year, count(*) AS questions, count(*) - count(wait) AS unanswered,
       count(*) FILTER (wait < 86400) AS answered_in_day,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits GROUP BY year
"""

STACKED_PERIOD_VOTES = f"""
SELECT post_id, period,
       count(*) FILTER (period = 'before') AS before_covid_votes,
       count(*) FILTER (period = 'during') AS during_covid_votes,
       count(*) FILTER (period = 'after') AS after_covid_votes,
       count(*) AS votes
FROM {SELECTED_VOTES} GROUP BY post_id, period
"""

CUSTOM_PERIOD_VOTES = """
SELECT post_id, vote_type_id,
       count(*) FILTER (creation_date < '2020-03-15') AS before_votes,
       count(*) FILTER (creation_date >= '2020-03-15' AND creation_date < '2021-07-01')
           AS during_votes,
       count(*) FILTER (creation_date >= '2021-07-01') AS after_votes,
       count(*) FILTER (creation_date IS NULL) AS undated_votes,
       count(*) AS votes
FROM votes WHERE vote_type_id IN (2, 3) AND post_id IS NOT NULL GROUP BY ALL
"""

VOTE_TYPE_CUBE = f"""
SELECT grouping(period, vote_type_id, post_type_id)::INT AS rolled_up,
       period, vote_type_id, post_type_id, count(*) AS votes, count(DISTINCT post_id) AS voted_posts
FROM (
    SELECT {period("votes.creation_date")} AS period, vote_type_id, post_type_id, post_id
    FROM votes LEFT JOIN posts ON posts.id = post_id
)
GROUP BY CUBE (period, vote_type_id, post_type_id) HAVING count(*) > 0
"""

VOTE_AGE_HISTOGRAM = f"""
WITH aged AS (
    SELECT period, vote.creation_date::DATE - posts.creation_date::DATE AS age
    FROM {SELECTED_VOTES} AS vote JOIN posts ON posts.id = post_id
)
SELECT period,
       CASE WHEN age < 0 THEN 'negative' WHEN age = 0 THEN 'same_day' WHEN age < 8 THEN 'week'
            WHEN age < 31 THEN 'month' WHEN age < 366 THEN 'year' WHEN age >= 366 THEN 'older'
            ELSE 'unknown' END AS age_band,
       count(*) AS votes, count(*) / sum(count(*)) OVER (PARTITION BY period) AS share
FROM aged GROUP BY period, age_band
"""

_DEDUPLICATED_VOTES = """(
    SELECT DISTINCT *, creation_date::DATE AS day
    FROM votes WHERE post_id IS NOT NULL AND creation_date IS NOT NULL
)"""

POST_SCORE_TIMELINE = f"""
SELECT *, (sum(up_votes - down_votes) OVER (PARTITION BY post_id ORDER BY day))::BIGINT
              AS running_score
FROM (
    SELECT post_id, day, count(*) FILTER (vote_type_id = 2) AS up_votes,
           count(*) FILTER (vote_type_id = 3) AS down_votes
    FROM {_DEDUPLICATED_VOTES} WHERE vote_type_id IN (2, 3) GROUP BY ALL
)
"""

PEAK_VOTE_WEEKS = f"""
SELECT post_id, first(day ORDER BY week_votes DESC, day) AS peak_end,
       max(week_votes) AS peak_votes, count(*) AS total_votes
FROM (
    SELECT post_id, day, count(*) OVER (
        PARTITION BY post_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
    ) AS week_votes
    FROM {_DEDUPLICATED_VOTES} WHERE {SELECTED_VOTES_FILTER}
)
GROUP BY post_id
"""

VOTE_TREND_BASELINE = """
WITH counted AS (
    SELECT vote_type_id, date_trunc('month', creation_date) AS month, count(*) AS votes
    FROM votes WHERE vote_type_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT vote_type_id,
           unnest(generate_series(min(month), TIMESTAMP '2022-12-01', INTERVAL 1 MONTH)) AS month
    FROM counted GROUP BY vote_type_id
),
series AS (
    SELECT vote_type_id, month, (year(month) - 2019) * 12 + month(month) AS x,
           coalesce(votes, 0) AS y
    FROM months LEFT JOIN counted USING (vote_type_id, month)
),
lines AS (
    SELECT vote_type_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM series WHERE year(month) < 2019 GROUP BY ALL HAVING count(*) >= 2
)
SELECT vote_type_id, month::DATE AS month, y AS actual_votes, intercept + slope * x AS expected_votes
FROM series JOIN lines USING (vote_type_id) WHERE year(month) >= 2019
"""

MONTHLY_SITE_ACTIVITY = f"""
WITH happened AS (
    SELECT 'user' AS kind, creation_date AS time FROM site_users
    UNION ALL SELECT 'question', creation_date FROM {QUESTIONS}
    UNION ALL SELECT 'answer', creation_date FROM {ANSWERS}
    UNION ALL SELECT 'comment', creation_date FROM post_comments
    UNION ALL SELECT 'badge', date FROM badges
    UNION ALL SELECT 'vote', creation_date FROM votes
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(time)), max(time), INTERVAL 1 MONTH))::DATE
        AS month
    FROM happened
)
SELECT *, questions / nullif(lag(questions, 12) OVER (ORDER BY month), 0) - 1 AS questions_growth
FROM (
    SELECT month,
           count(*) FILTER (kind = 'user') AS new_users,
           count(*) FILTER (kind = 'question') AS questions,
           count(*) FILTER (kind = 'answer') AS answers,
           count(*) FILTER (kind = 'comment') AS comment_rows,
           count(*) FILTER (kind = 'badge') AS badges,
           count(*) FILTER (kind = 'vote') AS votes
    FROM months LEFT JOIN happened ON date_trunc('month', time) = month GROUP BY month
)
"""

USER_ACTIONS = """(
    SELECT owner_user_id AS user_id, creation_date FROM posts
    UNION ALL SELECT user_id, creation_date FROM post_comments
)"""

USER_ACTIVITY_PROFILE = f"""
SELECT id, display_name,
       (SELECT count(*) FROM {QUESTIONS} WHERE owner_user_id = person.id) AS questions,
       (SELECT count(*) FROM {ANSWERS} WHERE owner_user_id = person.id) AS answers,
       (SELECT sum(view_count)::BIGINT FROM {QUESTIONS} WHERE owner_user_id = person.id)
           AS total_views,
       (SELECT count(*) FROM post_comments WHERE user_id = person.id) AS comment_rows,
       (SELECT sum(score)::BIGINT FROM post_comments WHERE user_id = person.id) AS comment_score,
       (SELECT count(*) FROM badges WHERE user_id = person.id) AS badges,
       (SELECT count(*) FROM {SELECTED_VOTES} JOIN posts ON posts.id = post_id
        WHERE owner_user_id = person.id) AS selected_votes,
       (SELECT max(action.creation_date) FROM {USER_ACTIONS} AS action WHERE user_id = person.id)
           AS last_active
FROM site_users AS person
"""

SIGNUP_COHORT_RETENTION = f"""
WITH members AS (
    SELECT id AS user_id, date_trunc('month', creation_date)::DATE AS cohort,
           count(*) OVER (PARTITION BY date_trunc('month', creation_date)) AS cohort_users
    FROM site_users
)
SELECT cohort, date_diff('month', cohort, creation_date)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users,
       count(DISTINCT user_id) / cohort_users AS retention
FROM members JOIN {USER_ACTIONS} USING (user_id)
WHERE creation_date >= cohort GROUP BY cohort, months_since, cohort_users
"""

THREAD_SIZES = f"""
WITH members AS (
    SELECT id AS question_id, id AS post_id FROM {QUESTIONS}
    UNION ALL SELECT parent_id, id FROM {ANSWERS}
)
SELECT id AS question_id,
       (SELECT count(*) FROM {ANSWERS} WHERE parent_id = question.id) AS answers,
       (SELECT count(*) FROM members JOIN post_comments USING (post_id)
        WHERE members.question_id = question.id) AS comment_rows,
       (SELECT count(*) FROM members JOIN votes USING (post_id)
        WHERE members.question_id = question.id) AS vote_rows
FROM {QUESTIONS} AS question
"""

TOP_ANSWERERS_PER_TAG = f"""
SELECT tag,
       (row_number() OVER (
           PARTITION BY tag ORDER BY accepted_answers DESC, answers DESC, user_id
       ))::INT AS position,
       user_id, display_name, accepted_answers, answers
FROM (
    SELECT tag, author.id AS user_id, display_name, count(*) AS answers,
           count(*) FILTER (answer.id = question.accepted_answer_id) AS accepted_answers
    FROM (SELECT *, unnest({TAGS_EXPR}) AS tag FROM {QUESTIONS}) AS question
    JOIN {ANSWERS} AS answer ON answer.parent_id = question.id
    JOIN site_users AS author ON author.id = answer.owner_user_id
    GROUP BY ALL
)
QUALIFY position <= 5
"""

UNANSWERED_BACKLOG = f"""
WITH ends AS (
    SELECT parent_id AS id, creation_date AS time FROM {ANSWERS}
    UNION ALL SELECT id, closed_date FROM {QUESTIONS}
),
spans AS (
    SELECT date_trunc('month', creation_date) AS opened,
           date_trunc('month', min(greatest(time, creation_date)) FILTER (time IS NOT NULL)) AS ended
    FROM {QUESTIONS} LEFT JOIN ends USING (id)
    WHERE creation_date IS NOT NULL GROUP BY id, creation_date
)
SELECT month::DATE AS month,
       (SELECT count(*) FROM spans WHERE opened = series.month) AS asked,
       (SELECT count(*) FROM spans WHERE ended = series.month) AS settled,
       (SELECT count(*) FROM spans
        WHERE opened <= series.month AND (ended IS NULL OR ended > series.month)) AS backlog
FROM (
    SELECT unnest(generate_series(min(opened), max(coalesce(ended, opened)), INTERVAL 1 MONTH)) AS month
    FROM spans
) AS series
"""

BOUNTY_OUTCOMES = f"""
SELECT bounty_amount, count(*) AS bounties, count(*) FILTER (answers > 0) AS answered_bounties,
       avg(answers) AS answers_per_bounty
FROM (
    SELECT bounty.id, bounty_amount, count(DISTINCT answer.id) AS answers
    FROM votes AS bounty
    LEFT JOIN {ANSWERS} AS answer ON answer.parent_id = post_id
        AND answer.creation_date::DATE - bounty.creation_date::DATE BETWEEN 0 AND 6
    WHERE vote_type_id = 8 AND bounty.creation_date IS NOT NULL
      AND post_id IN (SELECT id FROM {QUESTIONS})
    GROUP BY ALL
)
GROUP BY bounty_amount
"""

# The rows of the five core reports, unioned under a common schema.
CORE_REPORT_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, (row_number() OVER ())::INT AS position, {label} AS label,
           {measure}::DOUBLE AS measure
    FROM ({sql})
    """
    for name, label, measure, sql in [
        ("posts_per_year", "year", "total_number", POSTS_PER_YEAR),
        ("top_users_by_views", "display_name", "total_views", TOP_USERS_BY_VIEWS),
        ("top_badge_per_year", "name", "max_percentage", TOP_BADGE_PER_YEAR),
        (
            "top_questions_by_comment_score",
            "title",
            "comments_total_score",
            TOP_QUESTIONS_BY_COMMENT_SCORE,
        ),
        (
            "top_posts_by_period_votes",
            "title",
            "during_covid_votes",
            TOP_POSTS_BY_PERIOD_VOTES,
        ),
    ]
)


def build_row_number_sql(sql: str) -> str:
    """Wrap an ordered query in a subquery with a 1-based ``position`` and the full row as ``entry``."""
    return f"(SELECT row_number() OVER () AS position, entry FROM ({sql}) AS entry)"


def _build_comparison_sql(check_name: str, report_sql: str, candidate_sql: str) -> str:
    return f"""(
    WITH report AS {build_row_number_sql(report_sql)}, restated AS {build_row_number_sql(candidate_sql)},
    apart AS (
        SELECT position FROM report FULL JOIN restated USING (position)
        WHERE report.entry IS DISTINCT FROM restated.entry
    )
    SELECT '{check_name}' AS check_name, (SELECT count(*) FROM report) AS report_rows,
           (SELECT count(*) FROM restated) AS sql_rows,
           CASE WHEN count(*) = 0 THEN 'equal'
                WHEN (SELECT list(entry ORDER BY entry) FROM report)
                     IS NOT DISTINCT FROM (SELECT list(entry ORDER BY entry) FROM restated) THEN 'order'
                ELSE 'rows' END AS verdict,
           count(*) AS differing_positions, min(position) AS first_difference
    FROM apart
    )"""


def _with_table_override(table_name: str, override_sql: str, sql: str) -> str:
    return f"WITH changed AS ({override_sql}) FROM (WITH {table_name} AS (FROM changed) FROM ({sql}))"


_DATED_POSTS = "FROM posts WHERE creation_date IS NOT NULL"
_ALL_AS_QUESTIONS = "SELECT * REPLACE (1 AS post_type_id) FROM posts"
_DURING_PERIOD_VOTES = "FROM votes WHERE year(creation_date) BETWEEN 2019 AND 2021"
CHECK_SQL_AGAINST_REPORT = " UNION ALL ".join(
    [
        _build_comparison_sql(
            "unchanged", TOP_QUESTIONS_BY_COMMENT_SCORE, TOP_QUESTIONS_BY_COMMENT_SCORE
        ),
        _build_comparison_sql(
            "dated_only",
            POSTS_PER_YEAR,
            _with_table_override("posts", _DATED_POSTS, POSTS_PER_YEAR),
        ),
        _build_comparison_sql(
            "all_posts",
            TOP_USERS_BY_VIEWS,
            _with_table_override("posts", _ALL_AS_QUESTIONS, TOP_USERS_BY_VIEWS),
        ),
        f"SELECT 'integer_year', count(*), count(*), 'columns', NULL, NULL FROM ({TOP_BADGE_PER_YEAR})",
        _build_comparison_sql(
            "during_only",
            TOP_POSTS_BY_PERIOD_VOTES,
            _with_table_override(
                "votes", _DURING_PERIOD_VOTES, TOP_POSTS_BY_PERIOD_VOTES
            ),
        ),
        _build_comparison_sql(
            "by_id", USER_VIEW_RANKING, f"FROM ({USER_VIEW_RANKING}) ORDER BY id"
        ),
    ]
)

_REPORT_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, position, unnest({headers.split()}) AS column_name, unnest(cells) AS cell
    FROM (SELECT (row_number() OVER ())::INT AS position, [*COLUMNS(*)] AS cells
          FROM (SELECT COLUMNS(*)::VARCHAR FROM ({sql})))
    """
    for name, sql, headers in [
        ("posts_per_year", POSTS_PER_YEAR, "Year TotalNumber"),
        ("top_users_by_views", TOP_USERS_BY_VIEWS, "Id DisplayName TotalViews"),
        ("top_badge_per_year", TOP_BADGE_PER_YEAR, "Year Name MaxPercentage"),
        (
            "top_questions_by_comment_score",
            TOP_QUESTIONS_BY_COMMENT_SCORE,
            "Title CommentCount ViewCount CommentsTotalScore DisplayName Reputation Location",
        ),
        (
            "top_posts_by_period_votes",
            TOP_POSTS_BY_PERIOD_VOTES,
            "Title Date PostId BeforeCOVIDVotes DuringCOVIDVotes AfterCOVIDVotes Votes",
        ),
    ]
)
REPORTS_FROM_RAW_TABLES = f"""
{EXPORTED_TABLES}
SELECT report, position, column_name,
       CASE WHEN column_name IN ('Year', 'Date', 'DisplayName', 'Name', 'Title', 'Location') THEN cell END
           AS text_value,
       CASE WHEN text_value IS NULL AND column_name <> 'MaxPercentage' THEN cell::BIGINT END AS integer_value,
       CASE WHEN column_name = 'MaxPercentage' THEN cell::DOUBLE END AS fraction_value
FROM ({_REPORT_CELLS})
"""
