"""Tests for the ML models: independently recomputed holdout metrics and data leakage checks."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from askmill.functions.duckdb_sql import TAGS_EXPR
from askmill.learning import (
    closing,
    tag_recommendations,
    tag_suggestions,
    topics,
    views,
)
from askmill.learning.common import REPORT_FILE
from askmill.plans.duckdb_sql import ANSWERS, QUESTIONS, USER_ACTIVITY_PROFILE
from askmill.registry import JOBS, JOBS_BY_PACKAGE
from askmill.sources.site import Site
from tests.support import assert_rows, connect_duckdb, collect_rows, table, write_site


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run(spark, site_folder, target):
    return lambda job: collect_rows(JOBS[job](spark, site_folder, target))


@pytest.fixture
def select(site_folder):
    return lambda sql: connect_duckdb(site_folder).sql(sql).fetchall()


@pytest.fixture
def is_learnable(site_folder, awkward_folder):
    """Accuracy thresholds apply only to the sample site, because the edge-case site is random."""
    return site_folder != awkward_folder


def read_report(target):
    return json.loads((Path(target) / REPORT_FILE).read_text())


def ranked_lists(rows):
    tags_by_key = defaultdict(list)
    for key, rank, tag in sorted(rows):
        assert rank == len(tags_by_key[key]) + 1 and tag not in tags_by_key[key]
        tags_by_key[key].append(tag)
    return tags_by_key


def most_common_tags(counts, limit):
    return sorted(counts, key=lambda tag: (-counts[tag], tag))[:limit]


def test_view_estimates_beat_mean_baseline(run, select, target, is_learnable):
    rows = run("estimate_question_views")
    expected_rows = select(
        f"SELECT id, view_count FROM {QUESTIONS} WHERE year >= 2022 OR view_count IS NULL"
    )
    assert sorted(row[:2] for row in rows) == sorted(expected_rows)
    assert all(0 <= estimate < float("inf") for *_, estimate in rows)

    train_views = select(
        f"SELECT view_count FROM {QUESTIONS} WHERE year < 2022 AND view_count >= 0"
    )
    mean = np.log1p(train_views).mean()
    actual, estimated = np.log1p(
        [row[1:] for row in rows if row[1] is not None and row[1] >= 0]
    ).T
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - prediction) ** 2)) for prediction in (estimated, mean)
    )
    expected_report = {
        "held_out_questions": len(actual),
        "error": rmse,
        "error_of_mean": baseline_rmse,
    }
    assert read_report(target) == pytest.approx(expected_report)
    assert rmse <= 0.75 * baseline_rmse or not is_learnable


def test_closed_questions_get_higher_probabilities(run, select, target, is_learnable):
    rows = run("predict_question_closed")
    expected_rows = select(
        f"SELECT id, closed_date IS NOT NULL FROM {QUESTIONS} WHERE year >= 2022"
    )
    assert sorted(row[:2] for row in rows) == sorted(expected_rows)
    assert all(0 <= prob <= 1 for *_, prob in rows)

    closed_probs, open_probs = (
        [prob for _, closed, prob in rows if closed == label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(closed_probs, open_probs)).mean() + 1) / 2
    assert read_report(target)["area_under_curve"] == pytest.approx(auc)
    assert auc >= 0.7 or not is_learnable


def test_suggested_tags_beat_popularity_baseline(run, select, target, is_learnable):
    suggested = ranked_lists(run("suggest_question_tags"))
    questions_sql = (
        f"SELECT id, coalesce({TAGS_EXPR}, []) FROM {QUESTIONS} WHERE title <> ''"
    )
    tag_counts = Counter(
        tag for _, tags in select(f"{questions_sql} AND year < 2022") for tag in tags
    )
    holdout = {
        post_id: set(tags)
        for post_id, tags in select(f"{questions_sql} AND year >= 2022")
    }
    assert suggested.keys() == holdout.keys()
    assert all(
        len(tags) == 3 and set(tags) <= set(tag_counts) for tags in suggested.values()
    )

    labelled = {post_id: tags for post_id, tags in holdout.items() if tags}
    hit_rate = np.mean(
        [not tags.isdisjoint(suggested[post_id]) for post_id, tags in labelled.items()]
    )
    baseline = np.mean(
        [
            not tags.isdisjoint(most_common_tags(tag_counts, 3))
            for tags in labelled.values()
        ]
    )
    assert list(read_report(target).values()) == pytest.approx(
        [len(labelled), hit_rate, baseline]
    )
    assert hit_rate >= baseline + 0.4 or not is_learnable


def test_recommended_tags_are_unseen_and_beat_popularity_baseline(
    run, select, target, is_learnable
):
    recommended = ranked_lists(run("recommend_tags_to_answerers"))
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, year, tag in select(f"""
        SELECT answer.owner_user_id, year(answer.creation_date), tag
        FROM {ANSWERS} AS answer JOIN (SELECT id, unnest({TAGS_EXPR}) AS tag FROM {QUESTIONS}) AS question
            ON question.id = answer.parent_id
        WHERE answer.owner_user_id IS NOT NULL AND answer.creation_date IS NOT NULL
    """):
        (train if year < 2022 else holdout)[user].add(tag)
    user_counts = Counter(tag for tags in train.values() for tag in tags)
    unseen = {
        user: {tag: user_counts[tag] for tag in user_counts.keys() - seen}
        for user, seen in train.items()
    }
    assert recommended.keys() <= unseen.keys()
    for user, tags in unseen.items():
        assert len(recommended[user]) == min(5, len(tags)) and set(
            recommended[user]
        ) <= set(tags)

    eval_users = [
        user for user, tags in unseen.items() if not holdout[user].isdisjoint(tags)
    ]
    hit_rate = np.mean(
        [not holdout[user].isdisjoint(recommended[user]) for user in eval_users]
    )
    baseline = np.mean(
        [
            not holdout[user].isdisjoint(most_common_tags(unseen[user], 5))
            for user in eval_users
        ]
    )
    assert list(read_report(target).values()) == pytest.approx(
        [len(eval_users), hit_rate, baseline]
    )
    assert hit_rate >= baseline + 0.15 or not is_learnable


def test_recommendations_are_independent_of_tag_order(spark, samples, tmp_path):
    posts = Site(spark, str(samples / "sf0.001")).posts
    sorted_tags = F.expr(
        "array_join(sort_array(regexp_extract_all(tags, '<[^<>]+>', 0)), '')"
    )
    original_df, reordered_df = (
        tag_recommendations.recommend_tags_to_answerers(
            input_df, str(tmp_path / name)
        ).rows
        for name, input_df in [
            ("first", posts),
            ("second", posts.withColumn("tags", sorted_tags)),
        ]
    )
    assert_rows(original_df, collect_rows(reordered_df))


def test_segments_are_compact_and_centroids_are_saved(spark, run, select, target):
    rows = sorted(run("user_segments"))
    counts_sql = f"SELECT id, questions, answers, comment_rows, badges FROM ({USER_ACTIVITY_PROFILE})"
    assert [row[:5] for row in rows] == sorted(select(counts_sql))

    features = np.log1p([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == set(range(5))
    means = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((features[:, None] - means) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    _, centroids, sizes = zip(
        *sorted(collect_rows(spark.read.parquet(f"{target}/centres")))
    )
    assert np.allclose(centroids, means) and list(sizes) == list(np.bincount(labels))


@pytest.mark.parametrize("kinds", [1, 2, 3, 49, 50, 51])
def test_segment_count_matches_distinct_profiles_up_to_k(spark, tmp_path, kinds):
    users = [(user,) for user in range(2 * kinds)]
    badges = [
        {"id": 100 * user + n, "user_id": user}
        for (user,) in users
        for n in range(user // 2)
    ]
    folder = write_site(tmp_path / "site", {"site_users": users, "badges": badges})
    pairs = set(
        collect_rows(JOBS["user_segments"](spark, folder).select("badges", "segment"))
    )
    assert (len(pairs), len({segment for _, segment in pairs})) == (
        kinds,
        min(kinds, 5),
    )


@pytest.mark.parametrize(
    "model, column, other_value",
    [
        (views.estimate_question_views, "view_count", "123456"),
        (closing.predict_question_closed, "closed_date", "creation_date"),
        (tag_suggestions.suggest_question_tags, "tags", "'<leaked>'"),
        (tag_recommendations.recommend_tags_to_answerers, "owner_user_id", "-1"),
    ],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, awkward_folder, tmp_path, model, column, other_value
):
    site = Site(spark, awkward_folder)
    extra_args = [site.users] if model is closing.predict_question_closed else []
    perturbed_col = F.when(
        F.year("creation_date") >= 2022, F.expr(other_value)
    ).otherwise(F.col(column))
    original_df, perturbed_df = (
        model(posts, *extra_args, str(tmp_path / name)).rows.drop(
            "view_count", "was_closed"
        )
        for name, posts in [
            ("first", site.posts),
            ("second", site.posts.withColumn(column, perturbed_col)),
        ]
    )
    assert_rows(original_df, collect_rows(perturbed_df))


def test_models_handle_minimal_training_data(spark, tmp_path):
    question = {"post_type_id": 1, "title": "Same", "view_count": 7, "tags": "<only>"}
    rows = [
        {**question, "id": n, "creation_date": day}
        for n, day in [(1, "2020-01-01"), (2, "2022-01-01")]
    ]
    posts = table(spark, "posts", rows)
    users = table(spark, "site_users", [])
    assert_rows(
        views.estimate_question_views(posts, str(tmp_path / "a")).rows, [(2, 7, 7.0)]
    )
    assert_rows(
        tag_suggestions.suggest_question_tags(posts, str(tmp_path / "b")).rows,
        [(2, 1, "only")],
    )
    untrained = closing.predict_question_closed(
        posts.filter("id = 2"), users, str(tmp_path / "c")
    )
    assert_rows(untrained.rows, [(2, False, 0.5)])
    assert untrained.report["area_under_curve"] is None


def test_recovers_synthetic_topics_and_their_drift(spark):
    # Synthetic titles whose topic mix shifts from cooking to sailing over time.
    cooking = "flour oven yeast dough crust bake".split()
    sailing = "mast keel sail rudder hull knot".split()
    topic_mix = [
        (2018, cooking, 90),
        (2018, sailing, 30),
        (2020, cooking, 60),
        (2020, sailing, 60),
    ]
    topic_mix += [(2023, sailing, 30)]
    titles = [
        (f"{year}-06-01", f"How to {' '.join((words * 2)[n % 6 : n % 6 + 4])}?")
        for year, words, count in topic_mix
        for n in range(count)
    ]
    titles += [("2020-06-01", None), ("2020-06-01", "Why is it so?")]
    posts = table(
        spark,
        "posts",
        [(n, 1, day, None, None, title) for n, (day, title) in enumerate(titles)],
    )
    rows = collect_rows(topics.title_topics(posts, topics=2))
    assert {
        words and frozenset(words.split(", ")): tuple(stats)
        for _, words, *stats in rows
    } == {
        frozenset(cooking): (150, 0.75, 60 / 121, 0.0),
        frozenset(sailing): (120, 0.25, 60 / 121, 1.0),
        None: (1, 0.0, 1 / 121, 0.0),
    }


def test_questions_with_same_tag_mostly_share_a_topic(spark, samples):
    posts = Site(spark, str(samples / "sf0.1")).posts
    tagged = topics.assign_question_topics(posts).join(
        posts.select(F.col("id").alias("post_id"), "tags"), "post_id"
    )
    topic_counts_by_tag = defaultdict(Counter)
    for tags, topic in collect_rows(
        tagged.filter("tags != ''").select("tags", "topic")
    ):
        topic_counts_by_tag[tags.partition(">")[0]][topic] += 1
    topic_sizes = sum(topic_counts_by_tag.values(), Counter())
    assert max(topic_sizes.values()) < 0.3 * topic_sizes.total()
    assert (
        sum(max(counts.values()) for counts in topic_counts_by_tag.values())
        > 0.7 * topic_sizes.total()
    )


@pytest.mark.parametrize("job", JOBS_BY_PACKAGE["learning"])
def test_empty_site_produces_no_predictions(spark, empty_folder, job):
    assert JOBS[job](spark, empty_folder).isEmpty()
