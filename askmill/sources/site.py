"""Batch and streaming readers for a site's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from askmill.sources.folders import Folder
from askmill.sources.schemas import EXPORT_SOURCES, TABLES

# The loader writes all tables in one pass, partitioned by this column.
TABLE_PARTITION = "table"
# By default, a file stream ignores files modified more than a week before the newest one.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Site:
    """A directory that stores each table as ``<name>.parquet`` or as a loader partition, ``table=<name>``.

    Tables are read with explicit schemas, so opening one does not trigger a Spark job.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{self._entry(name)}"
        )

    def stream(self, name: str, *, batch_bytes: int = 16 * 1024**3) -> DataFrame:
        """Read the table as a stream that processes each file once, ``batch_bytes`` per micro-batch."""
        relative_path = self._entry(name)
        if Folder(self.spark, self.folder).has_file(relative_path):
            # A file stream accepts a directory or a glob pattern, but not a single file path.
            relative_path = f"{{{relative_path}}}"
        reader = self.spark.readStream.schema(TABLES[name])
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.parquet(f"{self.folder}/{relative_path}")

    def main_tables(self) -> dict[str, DataFrame]:
        """Return the posts, users, comments, badges and votes DataFrames, keyed by table name."""
        return {source.table: self.table(source.table) for source in EXPORT_SOURCES}

    @property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @property
    def users(self) -> DataFrame:
        return self.table("site_users")

    @property
    def comments(self) -> DataFrame:
        return self.table("post_comments")

    @property
    def badges(self) -> DataFrame:
        return self.table("badges")

    @property
    def votes(self) -> DataFrame:
        return self.table("votes")

    @property
    def post_updates(self) -> DataFrame:
        return self.table("post_updates")

    @property
    def user_snapshots(self) -> DataFrame:
        return self.table("user_snapshots")

    @property
    def export_records(self) -> DataFrame:
        return self.table("export_records")

    def _entry(self, name: str) -> str:
        partition_dir = f"{TABLE_PARTITION}={name}"
        return (
            partition_dir
            if Folder(self.spark, self.folder).has(partition_dir)
            else f"{name}.parquet"
        )
