"""Tests for the quality classifier: weighted k-NN voting, held-out accuracy and label leakage."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from askmill.llm import jobs
from askmill.llm.quality import fit_quality_model, keep_good_documents, score_quality
from askmill.llm.texts import is_held_out
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, plan_of, collect_rows, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_low_quality_text(seed):
    return generate_prose(seed, 50).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic training data: every third text is low quality (all caps), and a few are duplicates with flipped labels.
    texts = [
        generate_prose(n, 50) if n % 3 else generate_low_quality_text(n)
        for n in range(60)
    ]
    labels = [(n, int((n % 3 > 0) == (n < 60))) for n in range(66)]
    docs_df = documents(spark, enumerate(texts + texts[:6]))
    return fit_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, labels), dimensions=12, neighbours=5
    )


def reference_weighted_vote(model, text):
    [embedding] = model.embed([(text or "").encode()])
    cosines = [float(embedding @ vector) for vector in model.vectors]
    threshold = sorted(cosines, reverse=True)[model.neighbours - 1]
    neighbours = [
        (cosine, label)
        for cosine, label in zip(cosines, model.labels)
        if cosine >= threshold
    ]
    votes = [
        (cosine**model.sharpness, label) for cosine, label in neighbours if cosine > 0
    ]
    if not votes:
        return float(model.labels.mean())
    return float(
        sum(weight * label for weight, label in votes)
        / sum(weight for weight, _ in votes)
    )


def test_edge_case_scores_match_weighted_knn_vote(odd_docs, no_docs, model):
    scored_df = score_quality(odd_docs, model)
    assert np.linalg.norm(model.vectors, axis=1) == pytest.approx(1)
    assert_rows(
        scored_df,
        [
            (doc_id, reference_weighted_vote(model, text))
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )
    assert (
        "Exchange" not in plan_of(scored_df) and score_quality(no_docs, model).isEmpty()
    )


def test_filter_drops_low_quality_documents_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None, generate_prose(99, 50)), (2, generate_low_quality_text(98))]
        )
    )
    assert (
        collect_rows(keep_good_documents(docs_df, model)) == collect_rows(docs_df)[:1]
    )


def test_vote_includes_all_examples_tied_with_kth_neighbour(spark):
    docs_df = documents(spark, [(n, "same text") for n in range(4)])
    labels = [(0, 1), (1, 0), (2, 0), (3, 0)]
    model_with_ties = fit_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, labels), neighbours=1
    )
    assert model_with_ties.vote([b"same text"]) == pytest.approx([0.25])


def test_fit_averages_duplicate_labels_skips_invalid_labels_and_caps_sample_size(
    spark, odd_docs
):
    rows = [(1, 0), (4, None), (5, 1), (5, 0), (6, 7), (10, 1), (77, 1), (None, 1)]
    labels_df = with_conflicting_columns(table(spark, LABELS_SCHEMA, rows))
    assert fit_quality_model(odd_docs, labels_df).labels.tolist() == [0, 0.5, 1]
    assert len(fit_quality_model(odd_docs, labels_df, most_examples=2).labels) == 2


def test_scores_default_to_one_half_without_labels(spark, odd_docs):
    scored_df = score_quality(
        odd_docs, fit_quality_model(odd_docs, table(spark, LABELS_SCHEMA, []))
    )
    assert {score for _, score in collect_rows(scored_df)} == {0.5}


def test_quality_scores_job_is_accurate_on_held_out_data_without_leakage(
    spark, sample_folder, tmp_path
):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    }
    rows = jobs.quality_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9

    flipped_label = F.when(is_held_out(3), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs_df, labels_df = (
        jobs.read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(jobs.quality_scores(spark, str(tmp_path)), map(tuple, rows))
