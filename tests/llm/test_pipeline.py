"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from askmill.llm import jobs
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import reference_fingerprint, reference_clusters
from tests.llm.test_tokenizing import WORDS, reference_token_ids, packed
from tests.support import assert_rows, collect_rows, table


def read_stage_tables(folder):
    return [pq.read_table(folder / name) for name, _ in corpus_pipeline.STAGES]


def test_each_stage_consumes_previous_stage_output(spark, sample_folder, tmp_path):
    encoded_df = corpus_pipeline.run(spark, sample_folder, str(tmp_path))
    filtered, deduped, mixed, _ = (
        stage.to_pylist() for stage in read_stage_tables(tmp_path)
    )

    docs_by_id = {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }
    assert all(doc == docs_by_id[doc["doc_id"]] for doc in filtered + deduped + mixed)
    accepted_ids = collect_rows(
        jobs.quality_scores(spark, sample_folder)
        .filter("predicted = 1")
        .select("doc_id")
    )
    assert sorted((doc["doc_id"],) for doc in filtered) == sorted(accepted_ids)

    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in filtered
    }
    clusters = reference_clusters(fingerprints.values(), 4)
    min_id_by_cluster = {
        clusters[simhash]: doc_id
        for doc_id, simhash in sorted(fingerprints.items(), reverse=True)
    }
    assert sorted(doc["doc_id"] for doc in deduped) == sorted(
        min_id_by_cluster.values()
    )
    assert len(deduped) < len(filtered) < len(docs_by_id)

    sizes = Counter()
    copy_counts = Counter(doc["doc_id"] for doc in mixed)
    for doc in deduped:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(sizes)
    assert all(
        abs(copy_counts[doc["doc_id"]] - targets[doc["source"]] / sizes[doc["source"]])
        < 1
        for doc in deduped
    )
    expected_ids = [
        (doc["doc_id"], packed(reference_token_ids(WORDS, doc["text"])))
        for doc in mixed
    ]
    assert_rows(encoded_df.select("doc_id", "token_ids"), expected_ids)


@pytest.mark.parametrize(
    "corpus, kept", [("odd_docs", [len(EDGE_CASE_ROWS), 8]), ("no_docs", [0, 0])]
)
def test_preserves_columns_for_edge_case_and_empty_corpora(
    spark, request, tmp_path, corpus, kept
):
    docs_df = request.getfixturevalue(corpus)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = table(
        spark, "doc_id BIGINT, quality INT", [(5, 1), (None, 0), (4, None)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    filtered, deduped, mixed, encoded = read_stage_tables(tmp_path)
    assert (
        filtered.column_names
        == deduped.column_names
        == mixed.column_names
        == docs_df.columns
    )
    assert [len(filtered), len(deduped)] == kept
    assert Counter(encoded["doc_id"].to_pylist()) == Counter(
        mixed["doc_id"].to_pylist()
    )
