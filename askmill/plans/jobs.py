"""Batch report jobs that run with default parameters against a folder of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from askmill.functions.votes import DOWN, UP
from askmill.plans import (
    activity,
    adhoc,
    authors,
    badges,
    core,
    extract,
    raw,
    sql_check,
    tags,
    threads,
    votes,
)
from askmill.sources.schemas import EXPORT_SOURCES
from askmill.sources.site import Site
from askmill.workspace import make_unique_path


def posts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the posts created in each calendar year."""
    return core.posts_per_year(Site(spark, folder).posts)


def top_users_by_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten users by total question views."""
    site = Site(spark, folder)
    return core.top_users_by_views(site.users, site.posts)


def top_badge_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's most awarded badge, with its share of that year's awards."""
    return core.top_badge_per_year(Site(spark, folder).badges)


def top_questions_by_comment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten questions by total comment score, with their authors."""
    site = Site(spark, folder)
    return core.top_questions_by_comment_score(site.comments, site.posts, site.users)


def top_posts_by_period_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty posts by down, offensive and spam votes from 2019 to 2021."""
    site = Site(spark, folder)
    return core.top_posts_by_period_votes(site.posts, site.votes)


def sql_post_period_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Count votes of the selected types per post and period, using a nested SQL query over named tables."""
    site = Site(spark, folder)
    return adhoc.run_sql(
        spark, adhoc.POST_PERIOD_VOTES, {"posts": site.posts, "votes": site.votes}
    )


def user_view_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all authors by total question views."""
    site = Site(spark, folder)
    return authors.user_view_ranking(site.users, site.posts)


def top_users_by_views_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's top ten authors by question views."""
    site = Site(spark, folder)
    return authors.top_users_by_views_per_year(site.users, site.posts)


def questions_with_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Join each question that has a title to its author."""
    site = Site(spark, folder)
    return authors.questions_with_owners(site.posts, site.users)


def location_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate question views by author location, with each location's most viewed author."""
    site = Site(spark, folder)
    return authors.location_leaders(site.users, site.posts)


def view_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each year's question views are among the top authors."""
    return authors.view_concentration(Site(spark, folder).posts)


def author_period_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the authors who stopped, started or kept posting across the three periods."""
    site = Site(spark, folder)
    return authors.author_period_patterns(site.posts, site.users)


def reputation_at_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question with its author's reputation and location as of its creation time."""
    site = Site(spark, folder)
    return authors.reputation_at_posting(site.posts, site.user_snapshots)


def badge_share_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each badge's award count and share of all awards per year."""
    return badges.badge_share_per_year(Site(spark, folder).badges)


def top_badges_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's most awarded badges, including ties."""
    return badges.top_badges_with_ties(Site(spark, folder).badges)


def badge_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes in each badge's yearly rank."""
    return badges.badge_rank_changes(Site(spark, folder).badges)


def posting_around_badges(spark: SparkSession, folder: str) -> DataFrame:
    """Compare users' posting activity in the thirty days before and after earning each badge."""
    site = Site(spark, folder)
    return badges.posting_around_badges(site.badges, site.posts)


def top_tags_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's ten most used tags."""
    return tags.top_tags_per_year(Site(spark, folder).posts)


def top_questions_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten questions per tag by total comment score."""
    site = Site(spark, folder)
    return tags.top_questions_per_tag(site.posts, site.comments, site.users)


def top_answerers_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five users per tag by accepted answer count."""
    site = Site(spark, folder)
    return tags.top_answerers_per_tag(site.posts, site.users)


def tag_period_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selected vote types' share of each tag's votes before, during and after 2019 to 2021."""
    site = Site(spark, folder)
    return tags.tag_period_votes(site.posts, site.votes)


def frequent_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of tags that frequently co-occur on questions."""
    return tags.frequent_tag_sets(Site(spark, folder).posts)


def post_comment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return comment totals for each post that has comments."""
    site = Site(spark, folder)
    return threads.post_comment_totals(site.posts, site.comments)


def top_comments_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three comments per post by score."""
    return threads.top_comments_per_post(Site(spark, folder).comments)


def best_answer_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question's top answer by net votes, and whether the accepted answer scores as high."""
    site = Site(spark, folder)
    return threads.best_answer_per_question(site.posts, site.votes)


def first_answer_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return question counts and time-to-first-answer statistics per year."""
    return threads.first_answer_times(Site(spark, folder).posts)


def unanswered_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the questions that were neither answered nor closed at the end of each month."""
    return threads.unanswered_backlog(Site(spark, folder).posts)


def bounty_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bounties answered within a week, by bounty amount."""
    site = Site(spark, folder)
    return threads.bounty_outcomes(site.posts, site.votes)


def stacked_period_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the three per-period vote counts, with missing counts filled with zero."""
    return votes.stacked_period_votes(Site(spark, folder).votes)


def custom_period_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Count upvotes and downvotes per post before, during and after 15 March 2020 to 1 July 2021."""
    start = datetime(2020, 3, 15)
    end = datetime(2021, 7, 1)
    return votes.custom_period_votes(Site(spark, folder).votes, (UP, DOWN), start, end)


def vote_type_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count votes and distinct voted posts by period, vote type and post type, with all subtotals."""
    site = Site(spark, folder)
    return votes.vote_type_cube(site.votes, site.posts)


def vote_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count votes of the selected types by period and post age at the time of the vote."""
    site = Site(spark, folder)
    return votes.vote_age_histogram(site.votes, site.posts)


def post_score_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each post's daily running score from its upvotes and downvotes."""
    return votes.post_score_timeline(Site(spark, folder).votes)


def peak_vote_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each post's seven-day window with the most votes of the selected types, to reveal vote spikes."""
    return votes.peak_vote_weeks(Site(spark, folder).votes)


def vote_trend_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each vote type's monthly counts from 2019 to 2022 with a forecast from its earlier trend."""
    return votes.vote_trend_baseline(Site(spark, folder).votes)


def monthly_site_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled monthly series of sign-ups, questions, answers, comments, badges and votes."""
    site = Site(spark, folder)
    tables = site.users, site.posts, site.comments, site.badges, site.votes
    return activity.monthly_site_activity(*tables)


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one activity profile per user from all five tables."""
    site = Site(spark, folder)
    tables = site.users, site.posts, site.comments, site.badges, site.votes
    return activity.user_activity_profile(*tables)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each monthly sign-up cohort that posts or comments in later months."""
    site = Site(spark, folder)
    return activity.signup_cohort_retention(site.users, site.posts, site.comments)


def sample_site_extract(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a 10% sample of threads as a five-table extract, and return each sampled thread's size."""
    target = target or make_unique_path(spark, "extract")
    sample = extract.write_extract(Site(spark, folder), target)
    return extract.thread_sizes(sample.posts, sample.comments, sample.votes)


def check_sql_against_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate six SQL queries against their reference reports, and return the first mismatch for each."""
    return sql_check.check_texts(Site(spark, folder).main_tables())


def reports_from_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run and unpivot the five core reports over raw tables with export column names and string dates."""
    records = Site(spark, folder).export_records
    return raw.unpivot_reports(
        {source.name: raw.build_raw_table(records, source) for source in EXPORT_SOURCES}
    )
