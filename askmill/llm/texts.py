"""Helpers for processing text in Python using size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askmill.functions.columns import ColumnOrName, as_column
from askmill.shipping import ship_library

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


def sanitise_text(column: ColumnOrName = "text") -> Column:
    """Cast the column to string, convert null to an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def text_bytes(column: ColumnOrName = "text") -> Column:
    """Return the result of ``sanitise_text`` as UTF-8 bytes."""
    return sanitise_text(column).cast("binary")


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one held-out fold of ``num_folds``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def split_batch(batch: pa.RecordBatch, max_bytes: int = _SLICE_BYTES) -> Batches:
    """Split a batch into chunks of at most ``max_bytes`` or a single row, preserving row order."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from split_batch(batch.slice(0, midpoint), max_bytes)
        yield from split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this library so executors can import it."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    text_col: Column,
    func: Callable[..., tuple],
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to each row's text, returning the ``keep`` columns and the fields in ``result_ddl``."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_type = pa.struct(to_arrow_schema(result_schema))
    output_cols = [*keep, *result_schema.names]

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_batch(batch):
                *passthrough, texts = chunk.columns
                results = pa.array(list(map(func, texts.to_pylist())), arrow_type)
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *results.flatten()], output_cols
                )

    projected = df.select(*keep, text_col.alias("_text"))
    return map_batches(
        projected,
        process_batches,
        StructType([*projected.schema.fields[:-1], *result_schema]),
    )
