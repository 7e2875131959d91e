"""Read a site's data dump: XML files with one ``<row Id="4" ... />`` element per line.

Rows are line-delimited, so files of any size are splittable and a malformed row does not affect others.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.literals import parse_as
from askmill.operators.reshape import union_tables
from askmill.session import session_settings
from askmill.sources.export import BAD_VALUE
from askmill.sources.export_files import (
    XML_EXTENSIONS,
    has_extension,
    list_files,
    infer_source_from_path,
)
from askmill.sources.folders import escape_glob_path
from askmill.sources.loader import LoadedExport, store_tables
from askmill.sources.schemas import EXPORT_SOURCES, ExportSource
from askmill.sources.xml_rows import with_attributes

BAD_MARKUP = "bad_markup"

# Matches a line containing only the XML declaration or root element tags.
_FRAME = r"\A\s*+(?:<\?xml[^>]*+>\s*+)?(?:</?+(?!row\b)[\w.:-]++[^<>]*+>\s*+){0,2}\z"
_LOAD_SETTINGS = {
    # Each task writes one table plus the quarantine. Allowing more open writers than that avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen for parsing would exceed this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def load_dump(
    spark: SparkSession,
    folder: str,
    location: str,
    prefix: str = "",
    endings: Sequence[str] = XML_EXTENSIONS,
) -> LoadedExport:
    """Load a directory of XML files into five named, typed tables, as ``load_export`` does for CSV.

    Attributes map to columns by name. Missing attributes are null, so empty strings stay distinct
    from nulls. A line that is not a single well-formed row, or has an unparseable number, timestamp
    or boolean, is quarantined with its file name and rejection reason, but without a line number.
    """
    # A path filter would be re-evaluated for every line. These paths are a subset of Spark's own file listing.
    path = F.col("_metadata.file_path")
    files = (
        list_files(spark, folder)
        .filter(has_extension(path, endings))
        .select("path", infer_source_from_path(path))
        .collect()
    )
    parsed = union_tables(
        _parse_rows(
            _read_lines(
                spark,
                [file for file, source_name in files if source_name == source.name],
            ),
            source,
        )
        for source in EXPORT_SOURCES
    )
    with session_settings(spark, _LOAD_SETTINGS):
        return store_tables([parsed], location, prefix)


def _read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read each ``line`` expected to contain a row, along with its ``file_name``."""
    lines = spark.read.text([escape_glob_path(file) for file in files]).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.make_valid_utf8("value").alias("line"),
    )
    return lines.filter(~F.col("line").rlike(_FRAME))


def _parse_rows(lines: DataFrame, source: ExportSource) -> DataFrame:
    """Parse one source's lines into the output format of ``parse_records``."""
    raw_rows = with_attributes(
        lines, {name: source.header_of(name) for name in source.kinds}
    )
    typed_row = F.struct(
        *(
            parse_as(F.col(name), data_type).alias(name)
            for name, data_type in source.kinds.items()
        )
    )

    has_parse_error = reduce(
        or_,
        ((F.col(name) != "") & F.col("row")[name].isNull() for name in source.kinds),
    )
    reason = F.when(~F.col("is_row"), BAD_MARKUP).when(has_parse_error, BAD_VALUE)
    return raw_rows.withColumn("row", typed_row).select(
        "file_name",
        F.lit(None).cast("bigint").alias("record_no"),
        F.lit(source.name).alias("source_table"),
        F.col("line").alias("csv_text"),
        "row",
        reason.alias("reason"),
        reason.isNull().alias("is_loadable"),
    )
