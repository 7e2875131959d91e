"""A quality classifier using similarity-weighted k-nearest neighbours in a latent semantic space.

Texts become TF-IDF vectors over hashed terms, and a truncated singular value decomposition of the
labelled examples' vectors gives the latent space (Deerwester et al., 1990). The examples' latent
vectors are broadcast, and every document is compared with all of them in blocked matrix products.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.chance import uniform_hash
from askmill.llm.texts import map_texts, text_bytes
from askmill.operators.ranking import top_k
from askmill.shipping import ship_library
from askmill.workspace import checkpoint

# Sizes and cosine similarity weights of the four feature groups (views): hashed words,
# character-class trigrams, gaps between repeated word bigrams, and text length.
_WORDS, _SHAPES, _REPEATS, _LENGTHS = _VIEW_WIDTHS = 1024, 512, 8, 16
_VIEW_WEIGHTS = 0.7, 1.0, 0.7, 0.3

# ASCII character classes. All other ASCII characters form a seventh class, and non-ASCII bytes an eighth.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        6 + byte // 0x80,
    )
    for byte in range(0x100)
)

# At this scale dot products of unit vectors are exact, so identical texts tie regardless of batching.
_QUANTISATION_SCALE = 2.0**24
_DOCUMENT_BATCH_SIZE = 128
# Components whose eigenvalue is below this fraction of the largest are rounding noise.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Fitted IDF weights (``rarity``), SVD components (``axes``), and the examples' unit ``vectors`` and ``labels``."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the L2-normalised latent vector of each text."""
        return _project_to_latent(
            _apply_tfidf_in_place(
                np.array([count_terms(text) for text in texts]), self.rarity
            ),
            self.axes,
        )

    def vote(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by ``cosine ** sharpness``."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.embed(texts) @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        text_indices, neighbour_indices = np.nonzero(
            similarities >= np.partition(similarities, kth, axis=1)[:, [kth]]
        )
        weights = (
            np.maximum(similarities[text_indices, neighbour_indices], 0.0)
            ** self.sharpness
        )
        total_weight = np.bincount(text_indices, weights)
        positive_weight = np.bincount(
            text_indices, weights * self.labels[neighbour_indices]
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(texts), self.labels.mean()),
            where=total_weight > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_examples: int = 8_000,
    dimensions: int = 48,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``most_examples`` of them are sampled, by a hash of the id. This bounds the training cost
    and the broadcast size of ``most_examples`` times ``dimensions`` values. Other labels, null ids and
    labels without a document are ignored. Examples are deduplicated by id, averaging the labels and
    picking one text deterministically. A ``sharpness`` above 1 lets a few close examples of a rare
    type of low-quality text outweigh many distant high-quality ones.
    """
    counts, example_labels = _collect_training_examples(docs, labels, most_examples)
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _apply_tfidf_in_place(counts, idf)
    components = _top_singular_vectors(tfidf, dimensions)
    batches = np.array_split(tfidf, len(tfidf) // _DOCUMENT_BATCH_SIZE + 1)
    vectors = np.concatenate(
        [_project_to_latent(batch, components) for batch in batches]
    )
    return QualityModel(idf, components, vectors, example_labels, neighbours, sharpness)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, using only its text and no shuffle.

    All examples tied with the k-th neighbour are included. Null and empty texts are scored like any
    other. A text similar to no example gets the mean training label, and without examples every
    score is 0.5. Null ids and duplicate rows are scored too, and extra columns are ignored.
    """
    return docs.select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )


def keep_good_documents(
    docs: DataFrame, model: QualityModel, *, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows that ``score_quality`` scores at least ``min_score``, keeping all columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) >= min_score)


def count_terms(text: bytes) -> np.ndarray:
    """Return the concatenated term counts of a text's four feature groups."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8).astype(
        np.int16
    )
    bigrams = (word_hashes[:-1] << 31) ^ word_hashes[1:]
    positions = np.argsort(bigrams, kind="stable")
    # Bin 0 holds first occurrences of a bigram, and higher bins hold longer gaps since the previous one.
    gaps = np.append(0, np.diff(positions) * (np.diff(bigrams[positions]) == 0))
    gap_bins = np.minimum((np.frexp(gaps)[1] + 1) // 2, _REPEATS - 1)
    feature_groups = [
        np.bincount(word_hashes % _WORDS, minlength=_WORDS),
        np.bincount(
            (char_classes[:-2] << 6) | (char_classes[1:-1] << 3) | char_classes[2:],
            minlength=_SHAPES,
        ),
        np.bincount(gap_bins, minlength=_REPEATS),
        np.arange(_LENGTHS) == min(len(word_hashes).bit_length(), _LENGTHS - 1),
    ]
    return np.concatenate(feature_groups, dtype=np.float32, casting="unsafe")


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the term counts and labels of up to ``max_examples`` labelled documents, sorted by id."""
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = checkpoint(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample_key = uniform_hash("doc_id", 0)
    # Downsample first so that each task does not send a full-size sample of its own.
    sampled_labels = top_k(
        matched_labels.filter(
            sample_key * matched_labels.count() < 2 * max_examples + 100
        ),
        max_examples,
        [sample_key],
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = map_texts(
        examples,
        text_bytes(),
        lambda text: (zlib.compress(count_terms(text), 1),),
        "terms binary",
        ["doc_id", "label"],
    )
    rows = sorted(
        features.groupBy("doc_id", "label").agg(F.min("terms").alias("terms")).collect()
    )
    counts = (np.frombuffer(zlib.decompress(row.terms), np.float32) for row in rows)
    return np.fromiter(counts, (np.float32, sum(_VIEW_WIDTHS)), len(rows)), np.array(
        [row.label for row in rows]
    )


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for start in range(0, len(texts), _DOCUMENT_BATCH_SIZE):
            batch_slice = slice(start, start + _DOCUMENT_BATCH_SIZE)
            scores[batch_slice] = broadcast_model.value.vote(
                texts[batch_slice].to_pylist()
            )
        return pa.array(scores)

    return score_texts(text_bytes())


def _apply_tfidf_in_place(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Overwrite ``counts`` with ``sqrt(counts) * idf``, scaling each feature group's L2 norm to its weight."""
    tfidf = np.sqrt(counts, out=counts)
    tfidf *= idf
    for feature_group, weight in zip(
        np.split(tfidf, np.cumsum(_VIEW_WIDTHS[:-1]), axis=1), _VIEW_WEIGHTS
    ):
        feature_group *= weight / _l2_norms(feature_group)
    return tfidf


def _top_singular_vectors(tfidf: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the leading right singular vectors from the smaller of the two Gram matrices."""
    is_wide = tfidf.shape[0] < tfidf.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        (tfidf @ tfidf.T if is_wide else tfidf.T @ tfidf).astype(np.float64)
    )
    leading = np.flatnonzero(
        eigenvalues > _ROUNDING_TOLERANCE * eigenvalues.max(initial=0)
    )[-dimensions:]
    return (
        tfidf.T @ eigenvectors[:, leading] / np.sqrt(eigenvalues[leading])
        if is_wide
        else eigenvectors[:, leading]
    )


def _project_to_latent(tfidf: np.ndarray, components: np.ndarray) -> np.ndarray:
    projected = tfidf @ components
    return (
        np.round(projected / _l2_norms(projected) * _QUANTISATION_SCALE)
        / _QUANTISATION_SCALE
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]
