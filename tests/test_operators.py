"""Tests for the generic DataFrame operators, checked against plain Python results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from askmill.operators.compare import SchemaMismatch, compare_tables
from askmill.operators.joins import (
    HotKeys,
    lookup_join,
    adaptive_lookup_join,
    with_group_totals,
)
from askmill.operators.ranking import best_by, filter_group_max, top_k, top_k_per_group
from askmill.operators.reshape import fill_missing_months, pivot_counts, union_tables
from askmill.operators.running import (
    as_of_join,
    with_row_number,
    with_running_totals,
    compute_value_positions,
)
from askmill.operators.sessions import merge_spans, aggregate_spans_by_time_bucket
from tests.support import assert_rows, plan_of, collect_rows, table

SCORES = [
    ("a", 3, 5),
    ("a", 1, 5),
    ("a", 2, 5),
    ("a", 4, None),
    (None, 6, None),
    (None, 5, None),
]


@pytest.fixture
def scores(spark):
    return table(spark, "team STRING, id BIGINT, score BIGINT", SCORES).repartition(3)


def test_top_k_breaks_ties_by_output_columns(scores):
    assert collect_rows(top_k(scores, 2, [F.desc("score")], ["id"])) == [(1,), (2,)]
    assert top_k(scores, 99, ["score"]).count() == len(SCORES)


def test_top_k_per_group_treats_null_as_a_group(scores):
    top_df = top_k_per_group(scores, 1, ["team"], [F.desc("score"), "id"])
    assert_rows(top_df, [("a", 1, 5, 1), (None, 5, None, 1)])


def test_best_by_ranks_nulls_last_and_breaks_ties_by_smallest_candidate(scores):
    assert_rows(
        scores.groupBy("team").agg(best_by("id", "score")), [("a", 1), (None, 5)]
    )


def test_filter_group_max_keeps_all_ties(scores):
    assert_rows(
        filter_group_max(scores, ["team"], "score").select("id"),
        [(1,), (2,), (3,), (5,), (6,)],
    )


def test_pivot_counts_fills_zeros_and_includes_unlisted_labels_in_total(scores):
    counts = pivot_counts(
        scores, ["team"], F.col("score"), {5: "fives", 6: "sixes"}, total="rows"
    )
    assert_rows(counts, [("a", 3, 0, 4), (None, 0, 0, 2)])


def test_union_tables_matches_columns_by_name(spark):
    unioned = union_tables(
        [table(spark, "a INT, b INT", [(1, 2)]), table(spark, "c INT, a INT", [(3, 4)])]
    )
    assert_rows(unioned, [(1, 2, None), (4, None, 3)])


def test_fill_missing_months_adds_zero_count_rows(spark):
    counts = table(
        spark, "month DATE, n BIGINT", [(date(2020, 2, 1), 7), (date(2019, 11, 1), 4)]
    )
    months = [date(2019, 11, 1), date(2019, 12, 1), date(2020, 1, 1), date(2020, 2, 1)]
    assert_rows(fill_missing_months(counts, "month"), zip(months, [4, 0, 0, 7]))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (1/3 key 0, 1/3 null keys) and a lookup table missing some keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3000).withColumn("key", key), spark.range(2000).selectExpr(
        "id AS key", "-id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(skewed, as_if_huge, how):
    df, lookup_df = skewed
    salted = lookup_join(df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_rows(salted, collect_rows(df.join(lookup_df, "key", how)))


def test_group_totals_match_with_and_without_hot_keys(skewed, as_if_huge):
    df, _ = skewed
    for hot_keys in (HotKeys(), HotKeys.of(df, ["key"])):
        totals = with_group_totals(
            df, ["key"], {"size": F.count("*")}, spread_by=["id"], hot=hot_keys
        )
        assert_rows(
            totals,
            [[(n, 0, 1000), (n, n, 1), (n, None, None)][n % 3] for n in range(3000)],
        )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(
    skewed, as_if_huge
):
    df, lookup_df = skewed

    def max_partition_fraction(joined):
        row_counts = Counter(
            part_id
            for part_id, _ in collect_rows(
                joined.select(F.spark_partition_id(), "value")
            )
        )
        return max(row_counts.values()) / row_counts.total()

    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(
            lookup_join(df, lookup_df, ["key"], spread_by=["id"], how="left")
        )
        < 1 / 4
    )


def test_salting_bounds_bucket_size_and_replication_when_one_hot_key_dominates(
    spark, as_if_huge, monkeypatch
):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id div 30) AS key")
    lookup_df = spark.range(3_000).toDF("key")
    monkeypatch.setattr(
        "askmill.operators.joins.shuffle_partitions", lambda spark: 4_000
    )
    hot_keys = HotKeys.of(df, ["key"])
    assert len(hot_keys.lanes) == 3_000
    bucket_sizes = (
        hot_keys.spread(df, ["key"], ["id"])
        .groupBy(*hot_keys.join_key(["key"]))
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] <= 2 * 90_000 / 4_000
    assert hot_keys.copy(lookup_df, ["key"]).count() <= 3_000 + 8 * 4_000


def test_broadcast_join_skips_hot_key_detection(skewed):
    df, lookup_df = skewed
    failing_df = df.filter(F.raise_error("read too early").isNull())
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(failing_df, lookup_df, ["key"], spread_by=["id"])
    )


def test_lookup_join_skips_salting_without_hot_keys(skewed):
    df, lookup_df = skewed
    assert HotKeys.of(df, ["key"]).lanes == {}
    assert "Generate" not in plan_of(
        lookup_join(df, lookup_df, ["key"], spread_by=["id"])
    )


def test_lookup_join_rejects_joins_unsafe_for_salting(skewed):
    df, lookup_df = skewed
    with pytest.raises(ValueError, match="full"):
        lookup_join(df, lookup_df, ["key"], spread_by=["id"], how="full")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            df,
            lookup_df.withColumn("key", F.col("key").cast("int")),
            ["key"],
            spread_by=["id"],
        )


def test_adaptive_lookup_join_broadcasts_small_table(skewed):
    assert "BroadcastHashJoin" in plan_of(
        adaptive_lookup_join(*skewed, ["key"], spread_by=["id"])
    )


def test_adaptive_lookup_join_does_not_broadcast_above_threshold(skewed, as_if_huge):
    assert "Broadcast" not in plan_of(
        adaptive_lookup_join(*skewed, ["key"], spread_by=["id"])
    )


def test_row_numbers_are_consecutive_across_empty_partitions(spark, as_if_huge):
    ordered = spark.range(0, 100, numPartitions=10).filter("id < 15 OR id >= 70")
    ids = [*range(15), *range(70, 100)]
    assert collect_rows(with_row_number(ordered)) == list(enumerate(ids, start=1))
    assert collect_rows(with_row_number(ordered.orderBy(F.desc("id")))) == list(
        enumerate(ids[::-1], start=1)
    )


def test_running_totals_accumulate_across_partitions(spark, as_if_huge):
    rng = random.Random(1)
    values = [0, *(rng.choice([None, rng.randint(-99, 99)]) for _ in range(300))]
    df = table(spark, "id BIGINT, value BIGINT", enumerate(values)).repartition(5)
    filled = [value or 0 for value in values]
    expected = zip(
        range(len(values)), values, accumulate(filled), accumulate(filled, max)
    )
    assert_rows(
        with_running_totals(df, ["id"], sums={"sum": "value"}, maxima={"max": "value"}),
        expected,
    )


def test_value_positions_are_computed_per_group(spark, as_if_huge):
    df = table(spark, "year INT, wait INT", [(1, 9), (1, 2), (1, 2), (2, 2), (2, 0)])
    expected = [(1, 2, 2, 2, 3), (1, 9, 1, 3, 3), (2, 0, 1, 1, 2), (2, 2, 1, 2, 2)]
    assert_rows(compute_value_positions(df, "year", "wait"), expected)


def test_as_of_join_uses_latest_version_even_if_value_is_null(spark, as_if_huge):
    history = table(
        spark,
        "key INT, since INT, value STRING",
        [(1, 10, "old"), (1, 20, None), (3, 0, "x")],
    )
    rows = [(1, 1, 9), (2, 1, 10), (3, 1, 25), (4, 2, 25), (5, None, 25), (6, 3, None)]
    df = table(spark, "id INT, key INT, time INT", rows)
    expected_versions = [
        (None, None),
        (10, "old"),
        (20, None),
        (None, None),
        (None, None),
        (None, None),
    ]
    joined = as_of_join(df, history, "key", at="time", since="since", spread_by="id")
    assert_rows(
        joined, [row + version for row, version in zip(rows, expected_versions)]
    )


def test_session_splits_only_when_gap_exceeds_timeout(spark):
    start = datetime(2021, 3, 14, 1, 45)
    timeout = timedelta(minutes=30)
    times = [
        start,
        start + timeout,
        start + 2 * timeout,
        start + 3 * timeout + timedelta(microseconds=1),
    ]
    events = table(spark, "key INT, time TIMESTAMP_NTZ", [(1, time) for time in times])
    sessions = merge_spans(
        aggregate_spans_by_time_bucket(
            events, "key", "time", 1800, {"n": F.count("*")}
        ),
        "key",
        1800,
        ["n"],
    )
    assert_rows(sessions, [(1, times[0], times[2], 3), (1, times[3], times[3], 1)])


def test_compare_tables_is_null_safe_and_ignores_row_order_by_default(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "x")]
    left, right = (table(spark, "a INT, b STRING", data) for data in (rows, rows[::-1]))
    assert compare_tables(left, right).is_equal()
    assert not compare_tables(left, right, ordered=True).is_equal()
    assert compare_tables(
        left.orderBy("a"), right.orderBy("a"), ordered=True
    ).is_equal()


def test_differences_count_duplicates_and_distinguish_null_from_empty_string(spark):
    left = table(spark, "a INT, b STRING", [(1, "x")] * 3 + [(2, None)])
    right = table(spark, "a INT, b STRING", [(1, "x"), (2, "")])
    expected = [(1, "x", "left", 2), (2, None, "left", 1), (2, "", "right", 1)]
    assert_rows(compare_tables(left, right).differences(), expected)


@pytest.mark.parametrize(
    "other", ["b STRING, a INT", "a BIGINT, b STRING", "a INT, B STRING", "a INT"]
)
def test_compare_tables_detects_schema_mismatch(spark, other):
    comparison = compare_tables(
        table(spark, "a INT, b STRING", []), table(spark, other, [])
    )
    assert not comparison.is_equal()
    with pytest.raises(SchemaMismatch, match="column [12]: left has"):
        comparison.differences()


def test_compare_tables_supports_arbitrary_column_names_and_types(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS side, 3 AS side, map('k', array(1)) AS m, double('NaN') AS n"
    )
    assert compare_tables(df, df).is_equal()
    assert not compare_tables(df, df.union(df)).is_equal()
