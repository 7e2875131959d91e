"""Map export files to sources, and report missing sources and unrecognised files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.sources.schemas import EXPORT_SOURCES

CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
XML_EXTENSIONS = (".xml", ".xml.gz", ".xml.bz2")
ANY_EXTENSION = ("",)

_MAX_REPORTED_FILES = 10


def has_extension(path: Column, extensions: Sequence[str]) -> Column:
    """Check case-insensitively whether a path ends with one of ``extensions``, which must be lowercase."""
    return reduce(or_, (F.lower(path).endswith(extension) for extension in extensions))


def infer_source_from_path(path: Column) -> Column:
    """Infer the source from a whole-word match in the file name, falling back to the parent folder name.

    ``Posts.csv``, ``posts-2.csv``, ``site.com-Posts.csv`` and ``Posts/part-7.csv`` all map to ``Posts``.
    The result is an empty string if no source matches or the name matches more than one.
    """

    def match_sources(segment_index: int) -> Column:
        segment = F.split_part(path, F.lit("/"), F.lit(segment_index))
        matches = (
            F.when(segment.rlike(f"(?i)(?<![a-z]){source.name}(?![a-z])"), source.name)
            for source in EXPORT_SOURCES
        )
        return F.concat_ws(",", *matches)

    return F.regexp_replace(
        F.when(match_sources(-1) != "", match_sources(-1)).otherwise(match_sources(-2)),
        ".*,.*",
        "",
    )


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively list each file's ``path``, skipping empty files and hidden ones (``_`` or ``.`` prefix)."""
    return (
        spark.read.format("binaryFile")
        .load(paths, recursiveFileLookup=True)
        .select("path")
    )


@dataclass(frozen=True)
class ExportGaps:
    """An export's missing sources and its count of unrecognised files, with example paths."""

    absent_sources: list[str]
    unrecognised_files: int
    examples: list[str]

    def __bool__(self) -> bool:
        return bool(self.absent_sources or self.unrecognised_files)

    def __str__(self) -> str:
        missing_message = f"There are no files of {', '.join(self.absent_sources)}."
        unrecognised_message = f"{self.unrecognised_files} of the files cannot be placed: {', '.join(self.examples)}"
        return " ".join(
            [missing_message] * bool(self.absent_sources)
            + [unrecognised_message] * bool(self.unrecognised_files)
        )


def find_gaps(
    spark: SparkSession, folder: str, extensions: Sequence[str] = CSV_EXTENSIONS
) -> ExportGaps:
    """Report which sources would be missing and which files skipped when loading with these extensions."""
    path = F.col("path")
    inferred_source = F.when(
        has_extension(path, extensions), infer_source_from_path(path)
    ).otherwise("")
    files = list_files(spark, folder).withColumn("source", inferred_source)
    file_counts = dict(files.groupBy("source").count().collect())
    examples = (
        files.filter(F.col("source") == "").orderBy(path).take(_MAX_REPORTED_FILES)
        if "" in file_counts
        else []
    )
    missing_sources = [
        source.name for source in EXPORT_SOURCES if source.name not in file_counts
    ]
    return ExportGaps(
        missing_sources, file_counts.get("", 0), [example.path for example in examples]
    )
