"""Pivot, union and gap-filling operators for count tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName


def pivot_counts(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    label: Column,
    label_to_column: Mapping[str, str],
    total: str | None = None,
) -> DataFrame:
    """Count rows per key into one zero-filled column per label, in a single aggregation.

    ``label_to_column`` maps labels to output column names. ``total`` names an optional count of all rows.
    """
    counts = [
        F.count_if(F.col("_label") == value).alias(name)
        for value, name in label_to_column.items()
    ]
    if total:
        counts.append(F.count("*").alias(total))
    return df.withColumn("_label", label).groupBy(*keys).agg(*counts)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def fan_out(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return an expression that explodes each row into one row per variant. Variants must have the same columns."""
    structs = [
        F.struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def with_group_share(
    counts: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    total: str,
    share_col: str = "share",
) -> DataFrame:
    """Add each group's ``total`` and each row's fraction of it, without a second scan.

    Intended for pre-aggregated counts, where each group has one row per category.
    """
    with_totals = counts.withColumn(
        total, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )
    return with_totals.withColumn(share_col, F.try_divide(count_col, total))


def fill_missing_months(counts: DataFrame, month_col: str) -> DataFrame:
    """Add zero-filled rows for the gaps in a table that has one row per month."""
    # This unpartitioned window is safe: it holds at most twelve rows per year, regardless of data volume.
    next_month = F.lead(month_col).over(Window.orderBy(month_col))
    month_ranges = counts.withColumn(
        "_through", F.coalesce(F.add_months(next_month, -1), month_col)
    )
    series = month_ranges.withColumn(
        "_month", F.explode(F.sequence(month_col, "_through", _one_month_interval()))
    )
    is_observed = F.col("_month") == F.col(month_col)
    measures = [name for name in counts.columns if name != month_col]
    return series.select(
        F.col("_month").alias(month_col),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def _one_month_interval() -> Column:
    return F.make_ym_interval(months=F.lit(1))
