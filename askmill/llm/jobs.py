"""Corpus processing jobs with production settings, run over a folder of Parquet tables.

The folder contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.llm import bpe, katz, licences, main_text, mixing, quality, simhash
from askmill.llm.pivot_search import PivotIndex, quantise
from askmill.llm.texts import is_held_out
from askmill.llm.token_counts import count_tokens
from askmill.llm.tokenizer_files import get_tokenizer_path
from askmill.workspace import checkpoint, make_unique_path

QUALITY_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
EMBEDDING_SCALE = 1024
QUERY_SPACING = 100
NEIGHBOURS = 10
# Notice phrases whose occurrences are counted in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """Train the quality classifier on the folder's labels, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return quality.fit_quality_model(docs, labels.filter(~is_held_out(QUALITY_FOLDS)))


def compute_mixing_rates(sizes: DataFrame) -> DataFrame:
    """Compute sampling rates that preserve the corpus size, with round-robin source weights of 5, 2 and 1."""
    return mixing.compute_sampling_rates(
        mixing.assign_weights_round_robin(sizes, SOURCE_WEIGHTS)
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each document as ``token_ids``, with SHA-256 digests of the ids and of the decoded text."""
    return bpe.round_trip_documents(
        docs, get_tokenizer_path(ENCODING_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, train_quality_model(docs, folder)).select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those exceeding a 1,024-token context window."""
    docs = read_table(spark, folder, "documents")
    cache_path = target or make_unique_path(spark, "token_counts")
    return count_tokens(
        docs, get_tokenizer_path(COUNTING_TOKENIZER), cache_path
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a bigram model trained on four fifths of the corpus."""
    docs = read_table(spark, folder, "documents")
    model_path = target or make_unique_path(spark, "language_model")
    return katz.fit_and_score(
        docs, model_path, held_out=is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by quantised inner product, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise("embedding", EMBEDDING_SCALE).alias("vector")
    )
    return PivotIndex.build(vectors).top_k(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    extracted = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return encode_with_digests(read_table(spark, folder, "documents")).drop("token_ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's current and target size."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = checkpoint(
        docs.select(
            "doc_id",
            "source",
            mixing.word_count().alias("size"),
            mixing.draw_key().alias("draw_key"),
        )
    )
    sampled = mixing.sample_copy_counts(
        doc_sizes,
        compute_mixing_rates(mixing.compute_source_sizes(doc_sizes, "size")),
        by="draw_key",
    )
    sampled_words = (F.col("document.size") * F.col("copies")).alias("taken")
    return sampled.select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence labels, ``BASE_PHRASES`` match positions and reuse restriction score."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    scanned = licences.scan_licences(read_table(spark, folder, "documents")).withColumn(
        "base", base_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )
