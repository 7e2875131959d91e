"""Tests for source mixing against a reference that iteratively redistributes the excess from capped sources."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from askmill.llm import duckdb_sql, jobs, mixing
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_matches_sql, assert_rows, plan_of, collect_rows, table

SIZES_SCHEMA = "source STRING, source_size BIGINT"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def test_redistributes_excess_until_no_source_exceeds_cap(spark, as_if_huge):
    rng = random.Random(8)
    names = [None, "", "Z", "a", "￿", "🙂", *(f"src{i}" for i in range(40))]
    sizes = {name: int(10 ** rng.uniform(0, 5)) for name in names} | {
        "a": 0,
        "src1": 70,
        "src12": 70,
    }
    targets = reference_targets(sizes)
    expected = [
        (name, size, targets[name], targets[name] / (size or 1))
        for name, size in sizes.items()
    ]
    assert_rows(
        jobs.compute_mixing_rates(table(spark, SIZES_SCHEMA, sizes.items())), expected
    )


def test_named_weights_exclude_unlisted_sources_and_respect_repeat_cap(spark):
    weighted_df = mixing.assign_weights_by_name(
        table(spark, SIZES_SCHEMA, [("a", 10), (None, 20), ("c", 900)]),
        {"a": 1, None: 9},
    )
    expected = [("a", 10, 20.0, 2.0), (None, 20, 40.0, 2.0), ("c", 900, 0.0, 0.0)]
    assert_rows(mixing.compute_sampling_rates(weighted_df, most_repeats=2), expected)


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark, request):
    rates_df = table(
        spark, "source STRING, rate DOUBLE", [("0", 0.25), ("1", 2.6), ("2", 3.0)]
    )
    docs_df = spark.range(16_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 4).cast("string").alias("source")
    )
    docs_df = docs_df.withColumn("text", F.lit("one"))
    mixed_df = mixing.mix_documents(docs_df, rates_df)
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan_of(mixed_df))
    copy_counts = Counter(collect_rows(mixed_df))
    for source, rate in [*collect_rows(rates_df), ("3", 0)]:
        counts = [
            copy_counts[doc_id, source, "one"]
            for doc_id in range(int(source), 16_000, 4)
        ]
        assert set(counts) == {math.floor(rate), math.ceil(rate)} and sum(counts) / len(
            counts
        ) == pytest.approx(rate, abs=0.03)
    assert (
        Counter(collect_rows(mixing.mix_documents(docs_df, rates_df, seed=1)))
        != copy_counts
    )
    request.getfixturevalue("as_if_huge")
    assert (
        Counter(collect_rows(mixing.mix_documents(docs_df.repartition(5), rates_df)))
        == copy_counts
    )


def test_documents_with_null_ids_are_sampled_independently(spark):
    docs_df = documents(spark, [(None, f"text {i}", "web") for i in range(4_000)])
    rates_df = table(spark, "source STRING, rate DOUBLE", [("web", 0.5)])
    assert mixing.mix_documents(docs_df, rates_df).count() == pytest.approx(
        2_000, abs=120
    )


def test_computes_source_sizes_and_upsamples_edge_case_rows_preserving_schema(odd_docs):
    sizes_df = mixing.compute_source_sizes(odd_docs)
    expected = Counter()
    for _, text, source in EDGE_CASE_ROWS:
        expected[source] += len(split_words(text))
    assert_rows(sizes_df, expected.items())
    mixed_df = mixing.mix_documents(odd_docs, sizes_df.withColumn("rate", F.lit(2.0)))
    assert mixed_df.dtypes == odd_docs.dtypes
    assert_rows(mixed_df, collect_rows(odd_docs) * 2)


def test_corpus_without_words_yields_empty_mix(odd_docs, no_docs):
    for docs_df in (no_docs, odd_docs.where("doc_id IN (1, 2, 3)")):
        assert mixing.mix_documents(
            docs_df, jobs.compute_mixing_rates(mixing.compute_source_sizes(docs_df))
        ).isEmpty()


def test_source_mix_job_meets_targets_within_tolerance(spark, samples):
    folder = str(samples / "sf0.1")
    mix_df = jobs.source_mix(spark, folder)
    assert_matches_sql(
        mix_df.select("doc_id", "size", "source_size"),
        duckdb_sql.DOCUMENT_AND_SOURCE_SIZES,
        folder,
    )
    assert mix_df.where("taken > 3 * size").isEmpty()
    stddev_bound = F.sqrt(F.sum(F.col("size") ** 2)) / 2
    source_stats = collect_rows(
        mix_df.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), stddev_bound
        )
    )
    targets = reference_targets({source: size for source, size, *_ in source_stats})
    for source, _, target, sampled_size, max_stddev in source_stats:
        assert (
            target == pytest.approx(targets[source])
            and abs(sampled_size - target) < 4 * max_stddev
        )
