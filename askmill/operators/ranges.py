"""Compact range filters for Parquet predicate pushdown, built from key sets of any size."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 12


def build_range_filter(keys: DataFrame, column: str, max_ranges: int = 16) -> Column:
    """Build a predicate of up to ``max_ranges`` ranges covering an integer column's values in ``keys``.

    Values are grouped into about 4,096 buckets, and the widest gaps between buckets are excluded.
    """
    key = F.col(column)
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, max((max_key - min_key).bit_length() - _BUCKET_BITS, 0))
    _, lows, highs = zip(
        *sorted(
            keys.filter(key.isNotNull())
            .groupBy(bucket)
            .agg(F.min(key), F.max(key))
            .collect()
        )
    )
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    starts = sorted([0, *indices_by_gap[: max_ranges - 1]])
    return reduce(
        or_,
        (
            key.between(lows[start], highs[end - 1])
            for start, end in zip(starts, [*starts[1:], 0])
        ),
    )
