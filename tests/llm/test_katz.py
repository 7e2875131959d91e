"""Test the Katz backoff model against a pure-Python reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from askmill.llm import jobs
from askmill.llm.katz import KatzModel, fit_and_score, good_turing_discounts
from askmill.llm.parcels import Route, sort_keys, unpack_entries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tests.support import assert_rows, collect_rows

START, END = "<start >", "<end >"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, word_counts in self.after.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.discounts = list(map(good_turing_discounts, counts_of_counts))
        self.spread = cache(self.spread)

    def events(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def spread(self, context):
        word_counts = self.after[context]
        discounts = self.discounts[len(context)]
        discounted = {
            word: count * discounts[min(count, len(discounts) - 1)]
            for word, count in word_counts.items()
        }
        total = word_counts.total() + (discounted == dict(word_counts))
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in word_counts)
            if context
            else 0
        )
        backoff = (1 - math.fsum(discounted.values()) / total) / (1 - lower_order_mass)
        return {word: count / total for word, count in discounted.items()}, backoff

    def probability(self, context, word):
        observed_probs, backoff = self.spread(context)
        return observed_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        unigram_counts = self.after[()]
        ngrams = self.events(text)
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            unigram_counts.total(),
            sum(
                math.log10((unigram_counts[word] + 0.5) / smoothed_total)
                for _, word in ngrams
            ),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def test_total_discount_equals_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 37, 7: 500}
    discounts = good_turing_discounts(counts_of_counts)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.222) / (1 - 0.222)) and discounts[6] == 1
    )
    assert sum(
        count * counts_of_counts[count] * (1 - discounts[count])
        for count in range(1, 6)
    ) == pytest.approx(1000)
    assert set(
        good_turing_discounts({})
        + good_turing_discounts({1: 9})
        + good_turing_discounts({1: 1, 2: 5})
    ) == {1}


@pytest.mark.parametrize(
    "order, fan_out",
    [(1, 99), (2, 4), (3, 99)],
    ids=["words", "relayed pairs", "triples"],
)
def test_edge_case_scores_match_reference_regardless_of_routing(
    odd_docs, tmp_path, monkeypatch, order, fan_out
):
    monkeypatch.setattr("askmill.llm.parcels.MOST_FAN_OUT", fan_out)
    held_out_ids = {4, 6, 10, 2**63 - 1}
    is_held_out = F.col("doc_id").isin(*held_out_ids)
    scored_df = fit_and_score(
        odd_docs, str(tmp_path), held_out=is_held_out, order=order, block_tokens=900
    )
    reference = ReferenceKatzModel(
        [text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id not in held_out_ids],
        order,
    )
    assert_rows(
        scored_df,
        [
            (doc_id, doc_id in held_out_ids, *reference.scores(text))
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )
    assert {path.name for path in tmp_path.glob("counts/order=*")} == {
        f"order={n + 1}" for n in range(order)
    }


def test_loaded_model_scores_new_texts_and_probabilities_sum_to_one(spark, tmp_path):
    texts = [generate_prose(seed, 50) for seed in range(20)] + ["always this"] * 9
    fit_and_score(documents(spark, enumerate(texts)), str(tmp_path))
    reference = ReferenceKatzModel(texts, 2)
    model = KatzModel.load(spark, str(tmp_path))
    next_words = [word for word in reference.after[()] if word != END] + ["unheard"]
    test_texts = [
        f"{first_word} {word}"
        for first_word in ("the", "always", "unheard")
        for word in [*next_words, ""]
    ]
    scores = dict(
        collect_rows(
            model.score(documents(spark, enumerate(test_texts))).select(
                "doc_id", "score"
            )
        )
    )

    totals = Counter()
    for doc_id, text in enumerate(test_texts):
        first_prob, _, *remaining_probs = (
            reference.probability(*ngram) for ngram in reference.events(text)
        )
        totals[text.split()[0]] += (
            10 ** scores[doc_id] / first_prob / math.prod(remaining_probs)
        )
    assert list(totals.values()) == pytest.approx([1, 1, 1], abs=1e-12)


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(
    spark, no_docs, tmp_path
):
    untrained_scores = fit_and_score(
        documents(spark, [(1, "a b")]), str(tmp_path / "a"), held_out=F.lit(True)
    )
    assert_rows(untrained_scores, [(1, True, 3, 0, 0, 0.0, 0.0)])
    assert fit_and_score(no_docs, str(tmp_path / "b")).isEmpty()


def test_shard_payloads_round_trip_keys_across_full_uint64_range():
    keys = np.array([0, 1, 2**62, 2**63, 2**64 - 1], np.uint64)
    packed = Route.to(3).parcels(2, 7, keys, np.arange(5) / 3)
    unpacked_keys, values = zip(
        *(unpack_entries(payload, 1) for payload in packed["payload"].to_pylist())
    )
    assert packed["shard"].to_pylist() == [0, 1, 2]
    assert np.array_equal(np.concatenate(unpacked_keys), keys) and np.array_equal(
        np.hstack(values)[0], np.arange(5) / 3
    )


def test_sorts_keys_that_differ_only_in_low_bits():
    keys = np.array([2**63 + 1, 3, 2**63, 0, 3, 2], np.uint64)
    sorted_keys, sort_indices = sort_keys(keys)
    assert sorted_keys.tolist() == sorted(keys.tolist()) and sort_indices.tolist() == [
        3,
        5,
        1,
        4,
        2,
        0,
    ]


def test_job_holds_out_one_fifth_and_outperforms_baseline(spark, samples):
    docs = pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    rows = [
        (doc["doc_id"], zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1, doc["text"])
        for doc in docs
    ]
    reference = ReferenceKatzModel(
        [text for _, held_out, text in rows if not held_out], 2
    )
    expected = [
        (doc_id, held_out, *reference.scores(text)) for doc_id, held_out, text in rows
    ]
    assert_rows(jobs.language_model_scores(spark, str(samples / "sf0.001")), expected)
    assert (
        sum(
            score - baseline
            for _, held_out, *_, baseline, score in expected
            if held_out
        )
        > 0
    )
