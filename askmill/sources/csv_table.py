"""Read arbitrary CSV files with headers into a single typed DataFrame."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from askmill.sources.csv_files import read_records
from askmill.sources.export import QUARANTINE_COLUMNS, parse_records, read_headers
from askmill.sources.export_files import (
    ANY_EXTENSION,
    CSV_EXTENSIONS,
    has_extension,
    list_files,
)
from askmill.sources.folders import Folder
from askmill.sources.inference import infer_column_types
from askmill.sources.schemas import ExportSource, build_schema
from askmill.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

_SOURCE = "table"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    extensions: Sequence[str] = CSV_EXTENSIONS,
    *,
    quarantine: str | None = None,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, matching columns by header name.

    If ``schema`` is given, its columns are read, with nulls for any that a file is missing. Otherwise,
    every column is read as the narrowest type that fits all of its values.

    No data is dropped silently. A single file is read regardless of its extension, but a folder raises
    ``ValueError`` if any file matches none of the ``extensions``. Malformed records are written to the
    new ``quarantine`` folder with their file name and rejection reason. If ``quarantine`` is not set,
    the first malformed record fails the job that reads the DataFrame.
    """
    if not Folder(spark, path).has_file("."):
        for unexpected_file in (
            list_files(spark, path)
            .filter(~has_extension(F.col("path"), extensions))
            .take(1)
        ):
            raise ValueError(
                f"{unexpected_file.path} does not end in {' or '.join(extensions)}."
            )
    records = read_records(spark, path, source=_SOURCE, endings=ANY_EXTENSION)
    if schema is None:
        schema = _infer_schema(records)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not schema.fields:
        raise ValueError(f"There are no columns to read in {path}.")

    parsed = parse_records(
        records, [ExportSource(_SOURCE, _SOURCE, schema, required=(), header_of=str)]
    )
    is_loadable = F.col("is_loadable")
    if quarantine is None:
        error_message = F.format_string(
            "Record %d of %s is malformed: %s", "record_no", "file_name", "reason"
        )
        return parsed.filter(
            F.when(is_loadable, True).otherwise(F.raise_error(error_message))
        ).select("row.*")
    if rejected_count := materialize_to_parquet(
        parsed.filter(~is_loadable).select(*QUARANTINE_COLUMNS), quarantine
    ).count():
        log.warning(
            "%d malformed records of %s are in %s", rejected_count, path, quarantine
        )
    return parsed.filter(is_loadable).select("row.*")


def _infer_schema(records: DataFrame) -> StructType:
    columns = read_headers(records).select(
        F.posexplode("names").alias("place", "column_name")
    )
    column_positions = columns.groupBy("column_name").agg(F.min("place").alias("place"))
    column_types = (
        infer_column_types(records)
        .join(column_positions, "column_name")
        .orderBy("place", "column_name")
    )
    return build_schema(
        {
            row.column_name: DataType.fromDDL(row.inferred_type)
            for row in column_types.collect()
        }
    )
