"""Tests for Lempel-Ziv fingerprints against the exact Jaccard similarity of the phrase sets."""

import pytest

from askmill.llm.lz_fingerprints import (
    NUM_HASHES,
    fingerprint,
    fingerprint_documents,
    fingerprint_texts,
    estimate_jaccard,
    extract_lz78_phrases,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows, plan_of, collect_rows, table


def compute_similarities(spark, pairs):
    fingerprints_df = fingerprint_texts(
        table(spark, "a STRING, b STRING", pairs), {"a": "a", "b": "b"}
    )
    return [
        value
        for (value,) in collect_rows(fingerprints_df.select(estimate_jaccard("a", "b")))
    ]


def jaccard(left, right):
    return len(extract_lz78_phrases(left) & extract_lz78_phrases(right)) / len(
        extract_lz78_phrases(left) | extract_lz78_phrases(right)
    )


def test_lz78_extracts_shortest_unseen_phrases():
    assert extract_lz78_phrases("abbababaab🙂ab") == {
        "a",
        "b",
        "ba",
        "bab",
        "aa",
        "b🙂",
        "ab",
    }


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [("abbababa", "abbabcc"), ("same", "same"), ("abc", "xyz"), ("abc", "")]
    assert compute_similarities(spark, [*pairs, (None, "")]) == pytest.approx(
        [*(jaccard(*pair) for pair in pairs), 1]
    )


def test_long_text_similarity_approximates_jaccard_and_decreases_with_edit_size(spark):
    text = generate_prose(1, 3_000)
    replacement = generate_prose(2, 3_000).upper()
    pairs = [
        (text, text[:prefix_len] + replacement[prefix_len:])
        for prefix_len in (14_000, 9_000, 4_000, 0)
    ]
    similarities = compute_similarities(spark, pairs)
    assert similarities == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.12)
    assert similarities == sorted(similarities, reverse=True) and similarities[0] < 1


def test_edge_case_fingerprints_have_bounded_size(odd_docs, no_docs):
    fingerprints_df = fingerprint_documents(odd_docs)
    expected = [
        (doc_id, fingerprint(text or "").tolist()) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(fingerprints_df, expected)
    assert (
        expected[0] == (1, [])
        and max(len(hashes) for _, hashes in expected) == NUM_HASHES
    )
    assert (
        "Exchange" not in plan_of(fingerprints_df)
        and fingerprint_documents(no_docs).isEmpty()
    )
