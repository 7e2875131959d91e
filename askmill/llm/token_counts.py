"""Token counting with a digest-keyed cache, so each distinct text is encoded only once."""

import json
from collections.abc import Callable
from functools import lru_cache

import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.texts import map_texts, sanitise_text
from askmill.llm.tokenizer_files import (
    PieceCache,
    PreTokenizer,
    TokenizerFile,
    encode_byte_level,
)
from askmill.operators.joins import lookup_join
from askmill.sources.folders import Folder
from askmill.workspace import checkpoint

CACHE_SCHEMA = "digest binary, n_tokens long"
# Broadcast up to this many uncached digests (32 bytes each), so only their texts are shuffled.
CACHE_MISS_THRESHOLD = 100_000


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_folder: str,
    *,
    few_misses: int = CACHE_MISS_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for every row.

    Counts match the ``tokenizers`` library with special token insertion, truncation and padding
    disabled. The cache has one Parquet directory per tokenizer version, keyed by the SHA-256 of the
    normalised text. Normalisation never changes a count: nulls become empty strings and invalid
    UTF-8 is replaced. Each distinct uncached text is encoded once and its count appended, so a rerun
    scans the texts once without shuffling them. Duplicate entries from an interrupted run are harmless.

    Empty texts have zero tokens. Rows with null ids and duplicate rows are counted as usual, and
    extra columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.open(spark, tokenizer_path)
    cache = Folder(spark, cache_folder)
    partition_dir = f"tokenizer={tokenizer.version}"
    cache.make(partition_dir)

    def read_cached_counts() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(f"{cache.path}/{partition_dir}")

    texts = docs.select("doc_id", sanitise_text().alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    doc_digests = checkpoint(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")
        )
    )
    cache_misses = checkpoint(
        doc_digests.select("digest")
        .distinct()
        .join(read_cached_counts(), "digest", "anti")
    )

    if miss_count := cache_misses.count():
        if miss_count <= few_misses:
            uncached = texts.join(
                F.broadcast(cache_misses), "digest", "semi"
            ).dropDuplicates(["digest"])
        else:
            uncached = texts.dropDuplicates(["digest"]).join(
                cache_misses, "digest", "semi"
            )
        new_counts = map_texts(
            uncached,
            F.col("text"),
            lambda text: (_make_token_counter(tokenizer)(text),),
            "n_tokens long",
            keep=["digest"],
        )
        new_counts.write.mode("append").parquet(f"{cache.path}/{partition_dir}")

    counts = (
        read_cached_counts().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts = counts.join(
        cache_misses.withColumn("missed", F.lit(True)), "digest", "left"
    )
    return lookup_join(doc_digests, counts, ["digest"], spread_by=["doc_id"]).select(
        "doc_id", "n_bytes", "n_tokens", F.isnull("missed").alias("was_cached")
    )


@lru_cache(maxsize=1)
def _make_token_counter(tokenizer: TokenizerFile) -> Callable[[str], int]:
    """Build a token counting function. It caches counts per piece if ``PreTokenizer`` supports the tokenizer."""
    hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition.value)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    try:
        pre_tokenizer = PreTokenizer(json.loads(tokenizer.definition.value))
    except NotImplementedError:
        return lambda text: len(hf_tokenizer.encode(text, add_special_tokens=False))

    tokenize = hf_tokenizer.model.tokenize
    count_piece_tokens = PieceCache(
        lambda piece: len(tokenize(encode_byte_level(piece)))
    ).__getitem__

    def count_text_tokens(text: str) -> int:
        sections = pre_tokenizer.sections(text)
        regular_count = sum(
            sum(map(count_piece_tokens, pre_tokenizer.pieces(section)))
            for section in sections[::2]
        )
        return regular_count + len(sections) // 2

    return count_text_tokens
