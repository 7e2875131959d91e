"""Load a full export into five typed catalog tables and quarantine rejected records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.operators.reshape import fan_out, union_tables
from askmill.session import run_concurrently
from askmill.sources.catalog import register_tables, require_unused_names
from askmill.sources.export import QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, parse_records
from askmill.sources.folders import Folder
from askmill.sources.schemas import EXPORT_SOURCES, ExportSource, header_name
from askmill.sources.site import TABLE_PARTITION
from askmill.workspace import make_unique_name

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadedExport:
    """The result of a completed load. Its ``folder`` can be passed to any job as the input folder."""

    spark: SparkSession
    folder: str
    prefix: str
    sources: Sequence[ExportSource] = EXPORT_SOURCES

    @property
    def names(self) -> dict[str, str]:
        """The catalog name of each table, database-qualified so that a temporary view cannot shadow it."""
        return {source.table: self.prefix + source.table for source in self.sources}

    def table(self, table: str) -> DataFrame:
        """Read one of the loaded tables from the catalog."""
        return self.spark.table(self.names[table])

    def quarantine(self) -> DataFrame:
        """Read the rejected records, with their file names and rejection reasons."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            f"{self.folder}/{_partition_dir_name(QUARANTINE)}"
        )

    def rejections(self) -> DataFrame:
        """Count the rejected ``records`` and the physical ``lines`` they span, by source and reason."""
        line_count = F.sum(F.regexp_count("csv_text", F.lit("\n")) + 1).alias("lines")
        return (
            self.quarantine()
            .groupBy("source_table", "reason")
            .agg(F.count("*").alias("records"), line_count)
        )

    def account(self) -> DataFrame:
        """Return loaded, rejected and non-null row counts for each source and required column."""
        rejected_counts = (
            self.quarantine()
            .groupBy("source_table")
            .agg(F.count("*").alias("rejected"))
        )
        return (
            union_tables(self._filled_rows(source) for source in self.sources)
            .join(rejected_counts, "source_table", "left")
            .select(
                "source_table",
                "column_name",
                "loaded_rows",
                or_zero("rejected").alias("rejected_rows"),
                "filled_rows",
            )
        )

    def _filled_rows(self, source: ExportSource) -> DataFrame:
        counts = self.table(source.table).agg(
            F.count("*").alias("loaded_rows"),
            *(F.count(name).alias(name) for name in source.required),
        )
        unpivoted_counts = fan_out(
            {"column_name": F.lit(header_name(name)), "filled_rows": F.col(name)}
            for name in source.required
        )
        return counts.select(
            F.lit(source.name).alias("source_table"), "loaded_rows", unpivoted_counts
        )


def load_export(
    records: DataFrame,
    location: str,
    prefix: str = "",
    *,
    sources: Sequence[ExportSource] = EXPORT_SOURCES,
    null_texts: Sequence[str] = (),
) -> LoadedExport:
    """Store the five sources as the tables ``<prefix>posts``, ``<prefix>site_users`` and so on.

    The prefix may include a database, as in ``site.``. Records are parsed in one pass, or one pass per
    source if sources declare conflicting types for a column. See ``store_tables`` for failures and retries.

    Empty strings are read as null. Use ``null_texts`` for additional null markers, such as ``NA``.
    """
    name_type_pairs = {pair for source in sources for pair in source.kinds.items()}
    source_groups = (
        [sources]
        if len(name_type_pairs) == len(dict(name_type_pairs))
        else [[source] for source in sources]
    )
    parsed = run_concurrently(
        records.sparkSession, lambda group: parse_records(records, group), source_groups
    )
    return store_tables(parsed, location, prefix, sources, null_texts)


def store_tables(
    parsed: Sequence[DataFrame],
    location: str,
    prefix: str,
    sources: Sequence[ExportSource] = EXPORT_SOURCES,
    null_texts: Sequence[str] = (),
) -> LoadedExport:
    """Write parsed records to their target table or the quarantine, in a new folder under ``location``.

    If any of the tables already exists, this fails before writing anything. Tables are registered last,
    so an interrupted load leaves none in the catalog and is safe to retry.
    """
    spark = parsed[0].sparkSession
    qualified_prefix = (
        prefix if "." in prefix else f"{spark.catalog.currentDatabase()}.{prefix}"
    )
    loaded_export = LoadedExport(
        spark,
        f"{location.rstrip('/')}/{make_unique_name('load')}",
        qualified_prefix,
        sources,
    )
    require_unused_names(spark, loaded_export.names.values())

    is_rejected = ~F.col("is_loadable")
    target_table = F.when(is_rejected, QUARANTINE)
    for source in sources:
        target_table = target_table.when(
            F.col("source_table") == source.name, source.table
        )
    for records in parsed:
        output_df = records.select(
            "row.*",
            *(
                F.when(is_rejected, F.col(name)).alias(name)
                for name in QUARANTINE_COLUMNS
            ),
            target_table.alias(TABLE_PARTITION),
        )
        if null_texts:
            output_df = output_df.replace(
                list(null_texts), None, records.schema["row"].dataType.names
            )
        output_df.write.mode("append").partitionBy(TABLE_PARTITION).parquet(
            loaded_export.folder
        )

    folder = Folder(spark, loaded_export.folder)
    for table in [*loaded_export.names, QUARANTINE]:
        folder.make(_partition_dir_name(table))
    register_tables(
        spark,
        {
            loaded_export.names[source.table]: (
                f"{loaded_export.folder}/{_partition_dir_name(source.table)}",
                source.schema,
            )
            for source in sources
        },
    )
    return loaded_export


def _partition_dir_name(table: str) -> str:
    return f"{TABLE_PARTITION}={table}"
