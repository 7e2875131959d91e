"""Convert raw documents to training tokens: filter by quality, drop near-duplicates, mix sources, encode.

Each stage takes the Spark session, the previous stage's output and the folder of input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from askmill.llm import jobs, mixing, quality, simhash
from askmill.workspace import make_unique_path, materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that the quality classifier accepts."""
    return quality.keep_good_documents(docs, jobs.train_quality_model(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source weights. Upsampled copies keep the original id."""
    return mixing.mix_documents(
        docs, jobs.compute_mixing_rates(mixing.compute_source_sizes(docs))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and the decoded text."""
    return jobs.encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the encoded corpus.

    Each stage's output is written as Parquet under ``target`` (by default a new path in the shared
    folder) and read back by the next stage, so executor loss recomputes at most one stage.
    """
    target = target or make_unique_path(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{target}/{name}")
    return docs
