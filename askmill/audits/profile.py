"""Exact column profiling to detect nulls, duplicate ids and skew before they affect a report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.operators.reshape import fan_out, union_tables
from askmill.sources.schemas import EXPORT_SOURCES

# Each table's id, and the columns that the core reports read.
REPORT_COLUMNS = {
    source.table: tuple(dict.fromkeys(["id", *source.required]))
    for source in EXPORT_SOURCES
}


def profile_columns(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]] = REPORT_COLUMNS,
) -> DataFrame:
    """Return each column's row, null, distinct and duplicated value counts and top value frequency.

    Each table is scanned once, regardless of how many of its columns are profiled.
    """
    table_columns = [
        (table, column) for table, names in columns.items() for column in names
    ]
    frequencies = [
        _count_value_frequencies(
            tables[table], {name: table_columns.index((table, name)) for name in names}
        )
        for table, names in columns.items()
    ]
    # Add a zero-count placeholder row per column so that empty tables still appear in the output.
    placeholders = (
        frequencies[0]
        .sparkSession.range(0, len(table_columns), numPartitions=1)
        .select(
            F.col("id").cast("int").alias("slot"),
            F.lit(True).alias("is_null"),
            F.lit(0).alias("rows"),
        )
    )
    non_null_frequency = F.when(~F.col("is_null"), F.col("rows"))
    return (
        union_tables([*frequencies, placeholders])
        .groupBy("slot")
        .agg(
            F.lit([table for table, _ in table_columns])[F.col("slot")].alias(
                "table_name"
            ),
            F.lit([column for _, column in table_columns])[F.col("slot")].alias(
                "column_name"
            ),
            F.sum("rows").alias("total_rows"),
            F.sum(F.when(F.col("is_null"), F.col("rows"))).alias("null_rows"),
            F.count(non_null_frequency).alias("distinct_values"),
            F.count_if(non_null_frequency > 1).alias("repeated_values"),
            or_zero(F.max(non_null_frequency)).alias("top_value_rows"),
        )
        .drop("slot")
    )


def _count_value_frequencies(
    df: DataFrame, column_indices: Mapping[str, int]
) -> DataFrame:
    """Count ``rows`` per column and value. Unpivoting to one column per data type preserves types."""
    column_types = {name: df.schema[name].dataType for name in column_indices}
    value_columns = {
        f"value_{i}": data_type
        for i, data_type in enumerate(dict.fromkeys(column_types.values()))
    }
    unpivoted = fan_out(
        {
            "slot": F.lit(index),
            **{
                value_column: (
                    F.col(name)
                    if data_type == column_types[name]
                    else F.lit(None).cast(data_type)
                )
                for value_column, data_type in value_columns.items()
            },
            "is_null": F.isnull(name),
        }
        for name, index in column_indices.items()
    )
    grouped = df.select(unpivoted).groupBy("slot", *value_columns, "is_null")
    return grouped.agg(F.count("*").alias("rows")).drop(*value_columns)
