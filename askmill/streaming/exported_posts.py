"""Ingest posts CSV files as they arrive and incrementally update the posts-per-year report."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askmill.plans.core import posts_per_year
from askmill.sources.csv_files import read_records
from askmill.sources.export import QUARANTINE_SCHEMA, parse_records
from askmill.sources.export_files import (
    ANY_EXTENSION,
    CSV_EXTENSIONS,
    has_extension,
    infer_source_from_path,
)
from askmill.sources.folders import escape_glob_path
from askmill.sources.schemas import POSTS, POSTS_CSV
from askmill.sources.site import UNLIMITED_FILE_AGE
from askmill.sources.store import Store, StoredTable
from askmill.streaming.runner import start_store_sink
from askmill.workspace import checkpoint

log = logging.getLogger(__name__)

SEEN_FILES = StoredTable("files", "path STRING, is_loaded BOOLEAN")
LOADED_POSTS = StoredTable("posts", POSTS)
QUARANTINE = StoredTable("quarantine", QUARANTINE_SCHEMA)
REPORT = StoredTable("posts_per_year", "year STRING, total_number BIGINT")

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def start(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    *,
    extensions: Sequence[str] = CSV_EXTENSIONS,
    files_per_batch: int = 10_000,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new posts file in ``input_dir`` exactly once. Files must be added atomically.

    The stream handles only file discovery. The batch loader does the reading, so files of any size
    are split across tasks and validated by the same rules as in a full load. Files that are not
    posts files are logged and skipped, and ``SEEN_FILES`` records every discovered file.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(
        input_dir,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    path = F.col("path")
    is_posts_file = has_extension(path, extensions) & (
        infer_source_from_path(path) == POSTS_CSV.name
    )
    return start_store_sink(
        files.select(path, is_posts_file.alias("is_loaded")),
        folder,
        _load_files,
        every=every,
    )


def result(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly counts of the posts loaded so far. Posts without a date have a null year."""
    return Store(spark, folder).read(REPORT)


def _load_files(files: DataFrame, store: Store) -> None:
    store.append(SEEN_FILES, files)
    discovered_files = files.collect()
    if skipped := [row.path for row in discovered_files if not row.is_loaded]:
        log.warning(
            "%d new files are not posts files and were left out, such as %s",
            len(skipped),
            skipped[0],
        )
    paths = [escape_glob_path(row.path) for row in discovered_files if row.is_loaded]
    if not paths:
        return
    records = read_records(
        files.sparkSession, paths, source=POSTS_CSV.name, endings=ANY_EXTENSION
    )
    is_loadable = F.col("is_loadable")
    parsed = parse_records(records, [POSTS_CSV])
    parsed = checkpoint(
        parsed.withColumn("csv_text", F.when(~is_loadable, F.col("csv_text")))
    )
    posts = parsed.filter(is_loadable).select("row.*")
    store.append(LOADED_POSTS, posts)
    store.append(QUARANTINE, parsed.filter(~is_loadable))
    counts = store.read(REPORT).unionByName(posts_per_year(posts)).groupBy("year")
    store.replace(REPORT, counts.agg(F.sum("total_number").alias("total_number")))
