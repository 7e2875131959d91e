"""Infer column types from every value in an export, without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.functions.literals import PARSERS
from askmill.functions.records import split_fields
from askmill.sources.export import is_loose, read_headers

_FIELD_POSITION_KEY = ["file_name", "source_table", "field_count", "place"]
_EMPTY = "empty"


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all non-empty values of each source column, with field counts.

    Records with malformed quoting or a field count that differs from the header's are skipped. For
    duplicate header names, the first occurrence is used. Columns with no values default to string.

    Fields are pre-aggregated by file and position, and only the counts are joined to the headers.
    The records themselves are never joined or shuffled, regardless of file size.
    """
    type_counts = (
        records.filter((F.col("record_no") != 0) & ~is_loose(records))
        .select(
            "file_name", "source_table", split_fields(F.col("csv_text")).alias("fields")
        )
        .withColumn("field_count", F.size("fields"))
        .select(
            *_FIELD_POSITION_KEY[:-1],
            F.posexplode_outer("fields").alias("place", "field")
        )
        .groupBy(*_FIELD_POSITION_KEY, _narrowest_type(F.col("field")).alias("kind"))
        .count()
    )
    header_columns = (
        read_headers(records)
        .select("*", F.posexplode("names").alias("place", "column_name"))
        .filter(F.array_position("names", F.col("column_name")) == F.col("place") + 1)
        .withColumn("field_count", F.size("names"))
    )

    non_empty_count = _count_fields_of_types(*PARSERS, "string")
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(_count_fields_of_types("bigint") == non_empty_count, "bigint")
        .when(_count_fields_of_types("bigint", "double") == non_empty_count, "double")
        .when(_count_fields_of_types("boolean") == non_empty_count, "boolean")
        .when(
            _count_fields_of_types("timestamp_ntz") == non_empty_count, "timestamp_ntz"
        )
        .otherwise("string")
    )
    return (
        header_columns.join(type_counts, _FIELD_POSITION_KEY, "left")
        .groupBy("source_table", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            non_empty_count.alias("filled_fields"),
            _count_fields_of_types(_EMPTY).alias("empty_fields"),
            _count_fields_of_types("bigint").alias("integer_fields"),
            _count_fields_of_types("timestamp_ntz").alias("timestamp_fields"),
        )
    )


def _narrowest_type(field: Column) -> Column:
    type_expr = F.when(field == "", _EMPTY)
    for data_type, parse in PARSERS.items():
        type_expr = type_expr.when(parse(field).isNotNull(), data_type)
    return type_expr.otherwise("string")


def _count_fields_of_types(*data_types: str) -> Column:
    return or_zero(F.sum(F.when(F.col("kind").isin(*data_types), F.col("count"))))
