"""Lempel-Ziv phrase fingerprints that approximate compression-based similarity (Raff and Nicholas, 2017).

A text is parsed as in LZ78 compression: each phrase is the shortest run of characters that is not
yet in the dictionary. The fingerprint is a bottom-k sketch of the phrase hashes. Two fingerprints give
an estimate of the Jaccard similarity of the dictionaries, which is exact for short texts.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from askmill.functions.columns import ColumnOrName
from askmill.llm.texts import Batches, map_batches, split_batch, sanitise_text

NUM_HASHES = 128


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def fingerprint(text: str, hashes: int = NUM_HASHES) -> np.ndarray:
    """Return the smallest distinct 32-bit hashes of the text's phrases, in ascending order."""
    phrase_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, extract_lz78_phrases(text)), np.uint64
    ).astype(np.int32)
    phrase_hashes.sort()
    return np.delete(
        phrase_hashes, np.flatnonzero(phrase_hashes[1:] == phrase_hashes[:-1])
    )[:hashes]


def fingerprint_texts(
    df: DataFrame,
    texts: Mapping[str, ColumnOrName],
    *passthrough: ColumnOrName,
    hashes: int = NUM_HASHES
) -> DataFrame:
    """Return the ``passthrough`` columns and one fingerprint column per entry of ``texts``, named by its key.

    Runs in one pass without a shuffle, parsing each distinct text once per sub-batch across all columns.
    Identical texts have identical fingerprints, and null and empty texts have an empty one. Null ids
    and duplicate rows are processed normally, and extra columns are ignored.
    """
    projected = df.select(
        *passthrough, *(sanitise_text(text).alias(name) for name, text in texts.items())
    )
    num_passthrough = len(passthrough)

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            for sub_batch in split_batch(batch):
                columns = [
                    column.to_pylist() for column in sub_batch.columns[num_passthrough:]
                ]
                cache = {
                    text: fingerprint(text, hashes) for text in set().union(*columns)
                }
                arrays = [
                    pa.array([cache[text] for text in column], pa.list_(pa.int32()))
                    for column in columns
                ]
                yield pa.RecordBatch.from_arrays(
                    [*sub_batch.columns[:num_passthrough], *arrays],
                    sub_batch.schema.names,
                )

    fingerprint_fields = [StructField(name, ArrayType(IntegerType())) for name in texts]
    return map_batches(
        projected,
        fingerprint_batches,
        StructType([*projected.schema.fields[:num_passthrough], *fingerprint_fields]),
    )


def fingerprint_documents(docs: DataFrame, *, hashes: int = NUM_HASHES) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of each row's text, as computed by ``fingerprint_texts``."""
    return fingerprint_texts(docs, {"fingerprint": "text"}, "doc_id", hashes=hashes)


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, hashes: int = NUM_HASHES
) -> Column:
    """Estimate Jaccard similarity (0 to 1) as the fraction of the union's smallest hashes found in both fingerprints.

    Returns 1 if both fingerprints are empty, and null if either is null.
    """
    union_sketch = F.slice(F.sort_array(F.array_union(left, right)), 1, hashes)
    num_unmatched = F.array_size(
        F.array_except(union_sketch, F.array_intersect(left, right))
    )
    return 1 - num_unmatched / F.greatest(F.array_size(union_sketch), F.lit(1))
