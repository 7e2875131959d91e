"""Storage of a corpus as blocks of hashed tokens, from which n-gram keys are derived."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.parcels import pack, pack_entries, sort_keys, unpack, unpack_entries
from askmill.llm.texts import Batches, map_batches, split_batch, text_bytes
from askmill.session import session_settings
from askmill.workspace import make_unique_path, materialize_to_parquet

BLOCK_TOKENS = 2_000_000

# Words never contain whitespace, so a newline is a safe end-of-text marker.
_END_TOKEN = b"\n"
_START_KEY = np.uint64(0)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = "doc_ids array<long>, held_out array<boolean>, lengths array<long>, vocabulary binary, tokens binary"
# Keep input text batches small, and skip Parquet compression since the output is already compressed.
_WRITE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
}


def store_blocks(
    docs: DataFrame, held_out: Column, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Tokenise the documents once and write them to Parquet as numbered blocks of whole documents.

    Tokens are the words, with ASCII letters lowercased, followed by an end-of-text token.
    """

    def build_blocks(batches: Batches) -> Batches:
        documents, num_tokens = [], 0
        for batch in batches:
            for chunk in split_batch(batch):
                for doc_id, is_held_out, text in zip(*chunk.to_pydict().values()):
                    hashes = np.fromiter(
                        map(
                            xxhash.xxh3_64_intdigest,
                            [*text.lower().split(), _END_TOKEN],
                        ),
                        np.uint64,
                    )
                    documents.append((doc_id, is_held_out, hashes))
                    num_tokens += len(hashes)
                    if num_tokens >= block_tokens:
                        yield _build_block_row(documents)
                        documents, num_tokens = [], 0
        if documents:
            yield _build_block_row(documents)

    projected = docs.select(
        F.col("doc_id").cast("long"), held_out.eqNullSafe(True), text_bytes()
    )
    blocks = map_batches(
        projected.toDF("doc_id", "held_out", "text"), build_blocks, _BLOCK_SCHEMA
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    with session_settings(docs.sparkSession, _WRITE_CONF):
        return materialize_to_parquet(
            blocks, make_unique_path(docs.sparkSession, "token_blocks")
        )


@dataclass(frozen=True)
class Keys:
    """A block's dictionary-encoded keys: the sorted ``distinct`` keys and each token's ``index`` into them."""

    distinct: np.ndarray
    index: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "Keys":
        """Dictionary-encode ``keys`` like ``np.unique``, in a fraction of the time and memory."""
        keys, positions = sort_keys(keys)
        is_new = np.append(True, keys[1:] != keys[:-1])
        index = np.empty(len(keys), np.int32)
        index[positions] = np.cumsum(is_new, dtype=np.int32)
        index -= 1
        return cls(keys[is_new], index)

    def totals(self, mask: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        """Aggregate the tokens selected by ``mask``, returning keys, counts and per-key sums of ``values``."""
        counts, *sums = (
            np.bincount(self.index, column * mask) for column in (1.0, *values)
        )
        nonzero_indices = np.flatnonzero(counts)
        return [column[nonzero_indices] for column in (self.distinct, counts, *sums)]


class Block:
    """A decoded row of the table written by ``store_blocks``."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.held_out = row["held_out"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        vocabulary, _ = unpack_entries(row["vocabulary"][0].as_py())
        self._grams = {
            1: Keys(vocabulary, unpack(row["tokens"][0].as_py(), 1, np.int32)[0])
        }

    @classmethod
    def each(cls, batches: Batches) -> Iterator["Block"]:
        """Lazily decode each row of the batches into a block."""
        return (
            cls(batch.slice(row_index, 1))
            for batch in batches
            for row_index in range(batch.num_rows)
        )

    @cached_property
    def is_training(self) -> np.ndarray:
        """Boolean mask of the tokens that belong to training documents."""
        return np.repeat(~self.held_out.to_numpy(zero_copy_only=False), self.lengths)

    def grams(self, order: int) -> Keys:
        """Return the key of the n-gram of the given order that ends at each token."""
        if order not in self._grams:
            contexts = self.contexts(order)
            unigrams = self._grams[1]
            mixed_hashes = (
                contexts.distinct ^ (contexts.distinct >> np.uint64(32))
            ) * _ODD_MULTIPLIER
            self._grams[order] = Keys.of(
                mixed_hashes[contexts.index] + unigrams.distinct[unigrams.index]
            )
        return self._grams[order]

    def contexts(self, order: int) -> Keys:
        """Return the key of the (n-1)-gram preceding each token, or ``_START_KEY`` at a document's start."""
        lower_order_grams = self.grams(order - 1)
        index = np.roll(lower_order_grams.index, 1) + 1
        index[self.starts] = 0
        return Keys(np.append(_START_KEY, lower_order_grams.distinct), index)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(
            values, self.starts, dtype=np.result_type(values, np.int64)
        )


def _build_block_row(
    documents: list[tuple[int | None, bool, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, held_out, hashes = zip(*documents)
    unigrams = Keys.of(np.concatenate(hashes))
    return pa.record_batch(
        {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "held_out": pa.array([held_out], pa.list_(pa.bool_())),
            "lengths": pa.array([list(map(len, hashes))], pa.list_(pa.int64())),
            "vocabulary": [pack_entries(unigrams.distinct)],
            "tokens": [pack(unigrams.index)],
        }
    )
