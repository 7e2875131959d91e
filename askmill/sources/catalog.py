"""Register stored tables in the Spark catalog so that they can be queried with SQL."""

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askmill.session import session_settings
from askmill.sources.folders import Folder


class TableExistsError(ValueError):
    """Raised when a table to be created already exists."""


def require_unused_names(spark: SparkSession, names: Iterable[str]) -> None:
    """Raise ``TableExistsError`` if any name matches an existing table or view."""
    existing_names = [name for name in names if spark.catalog.tableExists(name)]
    if existing_names:
        raise TableExistsError(
            f"These tables exist already: {', '.join(existing_names)}"
        )


def register_tables(
    spark: SparkSession, tables: Mapping[str, tuple[str, StructType]]
) -> None:
    """Register fully written Parquet tables from ``{name: (folder, schema)}``, rolling all back on failure."""
    registered_names = []
    try:
        for name, (folder, schema) in tables.items():
            path = Folder(spark, folder).full_path
            spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
            registered_names.append(name)
    except BaseException:
        # The tables are external, so dropping them removes the catalog entries but keeps the data files.
        for name in registered_names:
            spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
        raise


def save_table(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Write rows to a new Parquet folder, registering it as a new table only after the write succeeds."""
    spark = rows.sparkSession
    require_unused_names(spark, [name])
    rows.write.parquet(folder)
    register_tables(spark, {name: (folder, rows.schema)})
    return spark.table(name)


def open_partitioned_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_column: str,
) -> None:
    """Create a table partitioned by one column if it does not exist, then recover its partitions."""
    if not spark.catalog.tableExists(name):
        table_folder = Folder(spark, folder)
        table_folder.make(".")
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({partition_column}) LOCATION :location",
            args={"name": name, "location": table_folder.full_path},
        )
    spark.catalog.recoverPartitions(name)


def append_to_table(rows: DataFrame, name: str) -> None:
    """Append rows to a table by column name, without committing leftover files from earlier writes.

    Hadoop uses the same staging directory for every write to a folder, so it would also commit completed
    task output from a killed write. A random application attempt ID gives this write its own directory.
    """
    spark = rows.sparkSession
    attempt_settings = {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))
    }
    with session_settings(spark, attempt_settings):
        rows.select(*spark.table(name).columns).write.insertInto(name)
