"""Corpus-scale training and scoring of an n-gram language model with Katz backoff (Katz, 1987).

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's total.
An unseen n-gram gets the next lower order's probability times the context's backoff weight, which
normalises the context's probabilities to sum to exactly 1. Unigrams back off to a single unknown
word, which receives the mass freed by their discounts. No n-gram is pruned.

A model is a folder with two Parquet tables, partitioned by ``order`` and keyed by 64-bit hashes:
``counts`` of the n-grams, and the ``total`` and ``backoff`` of their ``contexts``. Nothing that grows
with the corpus is broadcast or collected: each token block looks up its distinct keys in the tables.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.llm.parcels import (
    MOST_FAN_OUT,
    MESSAGE_SCHEMA,
    Route,
    unpack_responses,
    lookup_keys,
    sum_by_key,
)
from askmill.llm.texts import Batches, map_batches
from askmill.llm.token_blocks import BLOCK_TOKENS, Block, Keys, store_blocks
from askmill.session import session_settings, shuffle_partitions
from askmill.sources.folders import Folder
from askmill.workspace import make_unique_path, collect_scalar, materialize_to_parquet

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

_SUMMARY_FILE = "summary.json"
_TOKEN_BATCH_SIZE = 65_536
_WRITE_CONF = {
    # Parquet v2 delta encoding makes sorted keys a third smaller.
    "parquet.writer.version": "v2",
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class ModelSummary:
    """Global model statistics needed by every task.

    ``discounts[order - 1][count]`` is the fraction of its count that an n-gram retains; the last entry
    applies to all larger counts. ``freed`` is the total count removed from unigrams by discounting.
    """

    tokens: int
    words: int
    freed: float
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    def kept_share(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount coefficient for each count."""
        return np.take(self.discounts[order - 1], counts.astype(np.int64), mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model."""

    spark: SparkSession
    folder: str
    summary: ModelSummary

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model from the folder written by a completed ``fit_and_score`` run."""
        return cls(
            spark,
            folder,
            ModelSummary(**json.loads(Folder(spark, folder).read_text(_SUMMARY_FILE))),
        )

    @property
    def counts(self) -> DataFrame:
        return _read_counts(self.spark, self.folder)

    @property
    def contexts(self) -> DataFrame:
        schema = "key long, total long, backoff double, order int"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/contexts")

    def score(self, docs: DataFrame, *, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
        """Score another corpus as ``fit_and_score`` does, with all its rows held out."""
        corpus = _Corpus.of(
            docs, F.lit(True), block_tokens, model_tokens=self.summary.tokens
        )
        return _score_corpus(corpus, self, _lookup_counts(corpus, self))


def fit_and_score(
    docs: DataFrame,
    folder: str,
    *,
    held_out: Column | None = None,
    order: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train a model on the rows that are not ``held_out``, save it to a new ``folder``, and score all rows.

    Returns the ``SCORES_SCHEMA`` columns. ``score`` is the log10 probability of the whole text, including
    its end token. ``base_score`` is a unigram baseline with add-0.5 smoothing, and ``n_known`` counts
    the tokens that were seen in training.

    A null or empty text has only the end token. Duplicate rows and rows with a null id are each counted
    and scored, and extra columns are ignored. Without training rows all scores are 0. A context whose
    discounts free no mass gets a pseudocount of 1 for its unseen words, so no score is infinite.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    corpus = _Corpus.of(
        docs, F.lit(False) if held_out is None else held_out, block_tokens
    )
    with session_settings(spark, _WRITE_CONF):
        _count_ngrams(corpus, order).write.partitionBy("order").parquet(
            f"{folder}/counts"
        )
        model = KatzModel(spark, folder, _summarise(_read_counts(spark, folder), order))
        counts = materialize_to_parquet(
            _lookup_counts(corpus, model), make_unique_path(spark, "block_counts")
        )
        Folder(spark, folder).make("contexts")
        # Each order's backoff weights depend on the probabilities of the next lower order.
        for ngram_order in range(2, order + 1):
            _compute_backoff_weights(corpus, model, counts, ngram_order).write.parquet(
                f"{folder}/contexts/order={ngram_order}"
            )
    Folder(spark, folder).add_text(_SUMMARY_FILE, json.dumps(asdict(model.summary)))
    return _score_corpus(corpus, model, counts)


def good_turing_discounts(grams_by_count: Mapping[int, int]) -> list[float]:
    """Compute Katz discount coefficients, indexed by count from 0, given the number of n-grams per count.

    No discount is applied where the counts are too sparse or irregular to give one between 0 and 1.
    """
    mass = [
        count * grams_by_count.get(count, 0)
        for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    discounts = [1.0] * len(mass)
    if mass[-1] < mass[1]:
        cutoff_ratio = mass[-1] / mass[1]
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            if mass[count] and cutoff_ratio < mass[count + 1] / mass[count] < 1:
                discounts[count] = (mass[count + 1] / mass[count] - cutoff_ratio) / (
                    1 - cutoff_ratio
                )
    return discounts


@dataclass(frozen=True)
class _Corpus:
    """Persisted token blocks, and the routing of their keys to shards roughly the size of one block."""

    blocks: DataFrame
    route: Route

    @classmethod
    def of(
        cls, docs: DataFrame, held_out: Column, block_tokens: int, model_tokens: int = 0
    ) -> "_Corpus":
        blocks = store_blocks(docs, held_out, block_tokens)
        num_tokens = (
            collect_scalar(
                blocks.select(F.explode("lengths").alias("length")), F.sum("length")
            )
            or 0
        )
        num_shards = math.ceil(max(num_tokens, model_tokens) / block_tokens)
        return cls(
            blocks,
            Route.to(
                max(
                    num_shards, min(shuffle_partitions(docs.sparkSession), MOST_FAN_OUT)
                )
            ),
        )

    def ask(
        self,
        table: DataFrame,
        value_columns: list[str],
        get_keys: Callable[[Block, int], Keys],
        orders: Iterable[int],
    ) -> DataFrame:
        """Look up each block's distinct keys in ``table`` for the given n-gram orders."""
        route, orders = self.route, list(orders)

        def build_requests(batches: Batches) -> Batches:
            for block in Block.each(batches):
                for order in orders:
                    yield route.parcels(
                        order, block.number, get_keys(block, order).distinct
                    )

        requests = map_batches(self.blocks, build_requests, MESSAGE_SCHEMA)
        return lookup_keys(
            requests, table.filter(F.col("order").isin(orders)), value_columns, route
        )


@dataclass(frozen=True)
class _BlockStats:
    """The model's count and context lookup results for one token block."""

    block: Block
    summary: ModelSummary
    count_answers: pa.Table
    context_answers: pa.Table

    def counts(self, order: int) -> np.ndarray:
        """Return the training count of each distinct n-gram in the block."""
        return unpack_responses(self.count_answers, order, 1)[0]

    def probabilities(self, order: int) -> np.ndarray:
        """Return each token's probability given the preceding ``order - 1`` tokens."""
        ngrams = self.block.grams(order)
        discounted_counts = self.counts(order)
        discounted_counts *= self.summary.kept_share(order, discounted_counts)
        if order == 1:
            total = self.summary.tokens + (not self.summary.freed)
            return (
                np.where(
                    discounted_counts > 0, discounted_counts, self.summary.freed or 1.0
                )
                / total
            )[ngrams.index]

        contexts = self.block.contexts(order)
        context_stats = unpack_responses(self.context_answers, order, 2)
        # An unseen context uses the lower-order probabilities unchanged.
        total, backoff = np.where(context_stats[0] > 0, context_stats, 1.0)
        probs = self.probabilities(order - 1)
        for start in range(0, len(probs), _TOKEN_BATCH_SIZE):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            counts = discounted_counts[ngrams.index[batch]]
            context = contexts.index[batch]
            probs[batch] = np.where(
                counts > 0, counts / total[context], backoff[context] * probs[batch]
            )
        return probs


def _read_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("key long, count long, order int").parquet(
        f"{folder}/counts"
    )


def _count_ngrams(corpus: _Corpus, max_order: int) -> DataFrame:
    route = corpus.route

    def count_per_block(batches: Batches) -> Batches:
        for block in Block.each(batches):
            for order in range(1, max_order + 1):
                yield route.parcels(
                    order, block.number, *block.grams(order).totals(block.is_training)
                )

    counts = sum_by_key(
        map_batches(corpus.blocks, count_per_block, MESSAGE_SCHEMA), ["count"], route
    )
    return counts.withColumn("count", F.col("count").cast("long"))


def _summarise(counts: DataFrame, max_order: int) -> ModelSummary:
    # Counts too large to affect any discount share one bucket, so few rows are collected per order.
    buckets = counts.groupBy(
        "order", F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 2)).alias("times")
    )
    rows = sorted(
        buckets.agg(
            F.count("*").alias("grams"), F.sum("count").alias("tokens")
        ).collect()
    )
    discounts = [
        good_turing_discounts(
            {row.times: row.grams for row in rows if row.order == order}
        )
        for order in range(1, max_order + 1)
    ]
    unigrams = [row for row in rows if row.order == 1]
    freed_mass = sum(
        row.tokens * (1 - discounts[0][row.times])
        for row in unigrams
        if row.times <= MAX_DISCOUNTED_COUNT
    )
    return ModelSummary(
        sum(row.tokens for row in unigrams),
        sum(row.grams for row in unigrams),
        freed_mass,
        discounts,
    )


def _lookup_counts(corpus: _Corpus, model: KatzModel) -> DataFrame:
    return corpus.ask(
        model.counts, ["count"], Block.grams, range(1, model.summary.order + 1)
    )


def _map_blocks_with_stats(
    corpus: _Corpus,
    model: KatzModel,
    counts: DataFrame,
    order: int,
    func: Callable[[_BlockStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, cogrouped with its counts and its context statistics up to ``order``."""
    summary = model.summary
    responses = counts.withColumn("is_count", F.lit(True))
    if order > 1:
        contexts = corpus.ask(
            model.contexts, ["total", "backoff"], Block.contexts, range(2, order + 1)
        )
        responses = responses.union(contexts.withColumn("is_count", F.lit(False)))

    def process_block(block_row: pa.Table, block_responses: pa.Table) -> pa.Table:
        is_count = block_responses["is_count"].to_numpy()
        return func(
            _BlockStats(
                Block(block_row),
                summary,
                block_responses.filter(is_count),
                block_responses.filter(~is_count),
            )
        )

    return (
        corpus.blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _compute_backoff_weights(
    corpus: _Corpus, model: KatzModel, counts: DataFrame, order: int
) -> DataFrame:
    """Compute each context's backoff weight: the mass reserved for unseen words divided by their lower-order mass."""
    route = corpus.route

    def compute_partial_sums(evidence: _BlockStats) -> pa.Table:
        # An n-gram with count c contributes 1/c of its mass per occurrence, so it is counted once overall.
        block = evidence.block
        ngram_counts = np.maximum(evidence.counts(order), 1)
        ngram_index = block.grams(order).index
        freed_mass = (1 - evidence.summary.kept_share(order, ngram_counts))[ngram_index]
        seen_mass = evidence.probabilities(order - 1) / ngram_counts[ngram_index]
        partial_sums = block.contexts(order).totals(
            block.is_training, freed_mass, seen_mass
        )
        return pa.table(route.parcels(order, block.number, *partial_sums))

    messages = _map_blocks_with_stats(
        corpus, model, counts, order - 1, compute_partial_sums, MESSAGE_SCHEMA
    )
    sums = sum_by_key(messages, ["count", "freed", "covered"], route)
    pseudocount = (F.col("freed") == 0).cast("int")
    total = F.col("count").cast("long") + pseudocount
    unseen_mass = F.greatest(1 - F.col("covered"), F.lit(math.ulp(1.0)))
    return sums.select(
        "key",
        total.alias("total"),
        ((F.col("freed") + pseudocount) / total / unseen_mass).alias("backoff"),
    )


def _score_corpus(corpus: _Corpus, model: KatzModel, counts: DataFrame) -> DataFrame:
    return _map_blocks_with_stats(
        corpus, model, counts, model.summary.order, _score_block, SCORES_SCHEMA
    )


def _score_block(evidence: _BlockStats) -> pa.Table:
    block, summary = evidence.block, evidence.summary
    score = block.per_document(np.log10(evidence.probabilities(summary.order)))
    counts = evidence.counts(1)
    unigram_index = block.grams(1).index
    smoothed_probs = (counts + 0.5) / (summary.tokens + 0.5 * (summary.words + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": block.per_document((counts > 0)[unigram_index]),
            "train_tokens": np.full(len(block.lengths), summary.tokens, np.int64),
            "base_score": block.per_document(np.log10(smoothed_probs)[unigram_index]),
            "score": score,
        }
    )
