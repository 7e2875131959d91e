"""A mixture-of-unigrams topic model (Nigam et al., 2000), fitted by expectation maximisation (EM).

It assigns one topic per document, which suits short texts such as titles far better than MLlib's LDA
with its per-document topic mixture. Words are hashed into a fixed number of buckets, so the model has
a fixed size and is safe to broadcast. Each iteration shuffles only partial sums, never the documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askmill.learning.common import HASH_WIDTH
from askmill.workspace import checkpoint

# This bucket is appended once to every document, so its row of weights acts as the topic prior.
_PRIOR_BUCKET = 0


@dataclass(frozen=True)
class MixtureModel:
    """Per-topic log probabilities for the hash buckets in use, out of ``width`` in total."""

    width: int
    buckets: np.ndarray
    log_weights: np.ndarray

    def assign(self, docs: DataFrame, words_col: str) -> DataFrame:
        """Add each row's most likely ``topic``, based on the word array in ``words_col``."""
        posterior = self.posterior()

        def assign_topics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                topic = posterior(batch["buckets"]).argmax(axis=1).astype("int32")
                yield batch.drop_columns("buckets").append_column(
                    "topic", pa.array(topic)
                )

        schema = StructType(docs.schema.fields[:]).add("topic", "integer")
        return docs.withColumn(
            "buckets", _hash_to_buckets(words_col, self.width)
        ).mapInArrow(assign_topics, schema)

    def posterior(self) -> Callable[[pa.ListArray], np.ndarray]:
        """Return a self-contained function that maps each document's bucket list to topic probabilities."""
        width = self.width
        buckets = self.buckets
        log_weights = self.log_weights

        def predict_probabilities(docs: pa.ListArray) -> np.ndarray:
            dense_log_weights = np.zeros((width + 1, log_weights.shape[1]))
            dense_log_weights[buckets] = log_weights
            offsets = docs.offsets.to_numpy()[:-1] - docs.offsets[0].as_py()
            log_scores = np.add.reduceat(
                dense_log_weights[docs.flatten().to_numpy()], offsets
            )
            unnormalised = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
            return unnormalised / unnormalised.sum(axis=1, keepdims=True)

        return predict_probabilities


def fit_mixture(
    docs: DataFrame,
    words_col: str,
    num_topics: int,
    *,
    tolerance: float = 0.005,
    smoothing: float = 0.3,
    width: int = HASH_WIDTH,
    seed: int = 0,
) -> MixtureModel:
    """Fit ``num_topics`` topics to the arrays of distinct words in ``words_col``, hashed into ``width`` buckets.

    EM converges when an iteration reassigns at most a ``tolerance`` fraction of all words to another topic.
    No words are filtered out; ``smoothing`` stops a rare word from just reinforcing its own document's topic.
    """
    hashed_docs = checkpoint(
        docs.select(_hash_to_buckets(words_col, width).alias("buckets"))
    )
    initial_weights = (
        np.random.default_rng(seed).normal(size=(width, num_topics)).astype("float32")
    )
    model = MixtureModel(width, np.arange(width) + 1, initial_weights)
    previous_counts = 0.0
    while True:
        buckets, counts = _compute_expected_counts(hashed_docs, model)
        model = MixtureModel(
            width, buckets, _estimate_log_weights(buckets, counts, smoothing)
        )
        if np.abs(counts - previous_counts).sum() / 2 <= tolerance * counts.sum():
            return model
        previous_counts = counts


def _estimate_log_weights(
    buckets: np.ndarray, counts: np.ndarray, smoothing: float
) -> np.ndarray:
    is_word = buckets != _PRIOR_BUCKET
    weights = counts + 1
    smoothed_counts = counts[is_word] + smoothing
    weights[is_word] = smoothed_counts / smoothed_counts.sum(axis=0)
    return np.log(weights).astype("float32")


def _compute_expected_counts(
    hashed_docs: DataFrame, model: MixtureModel
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step, returning the buckets in use and their expected counts per topic.

    The result has at most one row per bucket, regardless of the number of documents.
    """
    posterior, width = model.posterior(), model.width
    topic_cols = [f"topic_{index}" for index in range(model.log_weights.shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((len(topic_cols), width + 1))
        for batch in batches:
            docs = batch["buckets"]
            flat_buckets = docs.flatten().to_numpy()
            doc_lengths = docs.value_lengths().to_numpy()
            for topic_counts, responsibilities in zip(
                partial_counts, posterior(docs).T
            ):
                topic_counts += np.bincount(
                    flat_buckets, np.repeat(responsibilities, doc_lengths), width + 1
                )
        used_buckets = np.flatnonzero(partial_counts.any(axis=0))
        yield pa.record_batch(
            [used_buckets, *partial_counts[:, used_buckets]],
            names=["bucket", *topic_cols],
        )

    schema = ", ".join(["bucket BIGINT", *(f"{name} DOUBLE" for name in topic_cols)])
    totals = (
        hashed_docs.mapInArrow(aggregate_partition, schema)
        .groupBy("bucket")
        .sum(*topic_cols)
        .toArrow()
    )
    buckets, *counts = (
        column.to_numpy() for column in totals.sort_by("bucket").columns
    )
    return buckets, np.column_stack(counts)


def _hash_to_buckets(words_col: str, width: int) -> Column:
    hashed = F.transform(words_col, lambda word: F.pmod(F.hash(word), F.lit(width)) + 1)
    return F.array_append(hashed, _PRIOR_BUCKET)
