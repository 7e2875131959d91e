"""Test helpers for building small tables and comparing results with expected rows or DuckDB output."""

import importlib
import importlib.util
import io
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askmill.registry import JOBS_BY_PACKAGE
from askmill.sources.schemas import TABLES

# Spark settings that force small inputs through the code paths for large, skewed tables.
LARGE_DATA_SETTINGS = {
    "spark.askmill.hotKeyRows": "2",
    "spark.askmill.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(
    schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Timestamps may be ISO strings."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    timestamp_cols = {
        field.name for field in schema if field.dataType.typeName() == "timestamp_ntz"
    }

    def parse_row(row: Mapping | Sequence) -> dict:
        values = row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        return {
            name: (
                datetime.fromisoformat(value)
                if name in timestamp_cols and isinstance(value, str)
                else value
            )
            for name, value in values.items()
        }

    return pa.Table.from_pylist(
        [parse_row(row) for row in rows], to_arrow_schema(schema)
    )


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame. The schema may be a site table name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_site(folder: Path, tables: Mapping[str, Iterable[Mapping | Sequence]]) -> str:
    """Write every site table to the folder as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in result.collect()]


def plan_of(result: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss in a local session by discarding shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    env = java_context.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in java_context.getPersistentRDDs().keySet():
        env.blockManager().master().removeRdd(rdd_id, True)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values (nulls first), then by their float values."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows(
    result: DataFrame, expected: Iterable[tuple], *, ordered: bool = False
) -> None:
    """Assert that the result contains exactly the expected rows, within floating-point tolerance."""
    actual = collect_rows(result)
    expected = list(expected)
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_survives_executor_loss(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], folder: str
) -> None:
    """Assert that executor loss after every checkpoint, count and Parquet write leaves the job's output unchanged."""

    def with_executor_loss(action: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    baseline_df = job(spark, folder)
    expected = collect_rows(baseline_df)
    with pytest.MonkeyPatch.context() as patch:
        for cls, name in [
            (type(baseline_df), "checkpoint"),
            (type(baseline_df), "count"),
            (type(baseline_df.write), "parquet"),
        ]:
            patch.setattr(cls, name, with_executor_loss(getattr(cls, name)))
        result = job(spark, folder)
    assert expected
    assert_rows(result, expected)
    simulate_executor_loss(spark)
    assert_rows(result, expected)


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, folder: Path | str, *, ordered: bool = False
) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query over the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, spark_types))
        assert_rows(result, expected.fetchall(), ordered=ordered)


def get_reference_sql() -> dict[str, str]:
    """Return the reference queries from each package's duckdb_sql module, keyed by job name."""
    queries = {}
    for package, jobs in JOBS_BY_PACKAGE.items():
        if importlib.util.find_spec(f"askmill.{package}.duckdb_sql"):
            namespace = vars(importlib.import_module(f"askmill.{package}.duckdb_sql"))
            queries |= {
                name: namespace[name.upper()]
                for name in jobs
                if name.upper() in namespace
            }
    return queries


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
