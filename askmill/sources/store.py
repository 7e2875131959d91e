"""Versioned Parquet tables, committed atomically so an interrupted job never exposes partial results.

Plain Parquet supports neither safely overwriting a table while reading it nor row-level updates.
Each write therefore goes to a new directory (a part), and a small manifest, written last, lists
each table's parts. Nothing is overwritten or deleted. A store supports one writer at a time.

Rows are sorted by key, so lookups can use Parquet statistics for data skipping. Compaction is
size-tiered: small parts are merged with each other before being merged with large ones. The cost
of a change therefore scales with the size of the change rather than the size of the table.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askmill.operators.ranges import build_range_filter
from askmill.operators.ranking import top_k_per_group
from askmill.operators.reshape import union_tables
from askmill.sources.folders import Folder
from askmill.workspace import make_unique_name

# Compact once appends or upserts have accumulated this many parts, to keep reads cheap.
MOST_CHANGE_SETS = 16


@dataclass(frozen=True)
class StoredTable:
    """A table definition: name, schema and, if it supports upserts, a non-null primary key.

    Rows are sorted by ``key``, or by ``sorted_by`` if the table has no key.
    """

    name: str
    schema: StructType | str
    key: Sequence[str] = ()
    sorted_by: Sequence[str] = ()

    @property
    def order(self) -> Sequence[str]:
        return self.key or self.sorted_by


class Store:
    """The latest committed snapshot of a directory's tables, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._manifest = {"version": -1, "batch": -1, "rows": {}, "changes": {}}
        if (latest_version := _find_latest_version(self._folder)) >= 0:
            self._manifest = json.loads(
                self._folder.read_text(_manifest_name(latest_version))
            )

    @property
    def version(self) -> int:
        """The latest committed version, starting at 0, or -1 for a new store."""
        return self._manifest["version"]

    @property
    def last_batch(self) -> int:
        """The ID of the last micro-batch committed by a stream, or -1 if there is none."""
        return self._manifest["batch"]

    def has(self, table: StoredTable) -> bool:
        """Return whether the table has ever been written."""
        return bool(self._parts("rows", table))

    def read(self, table: StoredTable) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it has never been written."""
        return self._current(table, F.lit(True))

    def read_matching(self, table: StoredTable, keys: DataFrame) -> DataFrame:
        """Return the current rows semi-joined with ``keys`` on all of its columns.

        ``keys`` must include the table's first sort column, which must be an integer, and should be
        cheap to compute. Only the ranges of that column that contain the keys are scanned.
        """
        if not self.has(table):
            return self.read(table)
        return self._current(table, build_range_filter(keys, table.order[0])).join(
            keys, keys.columns, "semi"
        )

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        part = self._write(table, _conform_to_schema(table, df))
        self._parts("rows", table)[:] = [part]
        self._parts("changes", table).clear()

    def append(self, table: StoredTable, df: DataFrame) -> None:
        """Append rows to a table that has no key."""
        if table.key:
            raise ValueError(
                f"{table.name} has a key, so its rows are upserted, not appended."
            )
        parts = self._parts("rows", table)
        parts.append(self._write(table, _conform_to_schema(table, df)))
        if len(parts) >= MOST_CHANGE_SETS:
            merge_slice = self._worth_merging(parts)
            parts[merge_slice] = [
                self._write(
                    table, self._scan(parts[merge_slice], _as_struct(table.schema))
                )
            ]

    def upsert(
        self, table: StoredTable, df: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then upsert ``df``, which must have one row per key."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by.")
        if not self.has(table):
            self.replace(table, df)
            return
        changes = [_conform_to_schema(table, df).withColumn("_removed", F.lit(False))]
        if remove is not None:
            changes.append(
                remove.select(*table.key).withColumn("_removed", F.lit(True))
            )
        self._add_changes(table, union_tables(changes))

        change_sets = self._parts("changes", table)
        if len(change_sets) < MOST_CHANGE_SETS:
            return
        if sum(map(self._folder.size, change_sets)) >= sum(
            map(self._folder.size, self._parts("rows", table))
        ):
            self.compact(table)
        else:
            merge_slice = self._worth_merging(change_sets)
            merged = _get_latest_changes(
                table,
                self._scan(change_sets[merge_slice], _build_changelog_schema(table)),
            )
            del change_sets[merge_slice]
            self._add_changes(table, merged)

    def compact(self, table: StoredTable) -> None:
        """Rewrite the whole table as a single part."""
        self.replace(table, self.read(table))

    def publish(self, batch_id: int | None = None) -> None:
        """Atomically commit all pending writes, making them visible to other readers."""
        if batch_id is not None:
            self._manifest["batch"] = batch_id
        self._manifest["version"] += 1
        self._folder.add_text(
            _manifest_name(self.version), json.dumps(self._manifest, indent=1)
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and interrupted runs, which a retention policy may expire."""
        unused = []
        for name, parts in self._manifest["rows"].items():
            used = {*parts, *self._manifest["changes"].get(name, [])}
            folder = Folder(self._spark, f"{self._folder.path}/{name}")
            unused += [
                f"{folder.path}/{n}"
                for n in folder.names()
                if f"{name}/{n}" not in used
            ]
        return unused

    def _parts(self, kind: str, table: StoredTable) -> list[str]:
        return self._manifest[kind].setdefault(table.name, [])

    def _current(self, table: StoredTable, key_filter: Column) -> DataFrame:
        schema = _as_struct(table.schema)
        base_rows = self._scan(self._parts("rows", table), schema).filter(key_filter)
        if not self._parts("changes", table):
            return base_rows
        changes = self._scan(
            self._parts("changes", table), _build_changelog_schema(table)
        ).filter(key_filter)
        unchanged = base_rows.join(
            changes.select(*table.key), list(table.key), "anti"
        ).select(*schema.names)
        return unchanged.union(
            _get_latest_changes(table, changes)
            .filter(~F.col("_removed"))
            .select(*schema.names)
        )

    def _add_changes(self, table: StoredTable, changes: DataFrame) -> None:
        change_sets = self._parts("changes", table)
        change_sets.append(
            self._write(table, changes.withColumn("_step", F.lit(len(change_sets))))
        )

    def _worth_merging(self, parts: Sequence[str]) -> slice:
        """Select at least two trailing parts to compact, from the oldest no larger than all newer ones combined."""
        sizes = [self._folder.size(part) for part in parts]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return slice(next(start_indices, len(parts) - 2), None)

    def _write(self, table: StoredTable, df: DataFrame) -> str:
        part = f"{table.name}/{make_unique_name(f'v{self.version + 1}')}"
        (df.orderBy(*table.order) if table.order else df).write.parquet(
            f"{self._folder.path}/{part}"
        )
        return part

    def _scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        if not parts:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).select(*null_columns).limit(0)
        paths = [f"{self._folder.path}/{part}" for part in parts]
        return self._spark.read.schema(schema).parquet(*paths)


def _manifest_name(version: int) -> str:
    return f"_manifest_{version:012d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
    upper_bound = 1
    while folder.has(_manifest_name(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not folder.has(_manifest_name(version)),
        )
        - 1
    )


def _build_changelog_schema(table: StoredTable) -> StructType:
    return (
        StructType(_as_struct(table.schema).fields[:])
        .add("_step", "integer")
        .add("_removed", "boolean")
    )


def _get_latest_changes(table: StoredTable, changes: DataFrame) -> DataFrame:
    return top_k_per_group(changes, 1, table.key, [F.desc("_step"), "_removed"]).drop(
        "position"
    )


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _conform_to_schema(table: StoredTable, df: DataFrame) -> DataFrame:
    schema = _as_struct(table.schema)
    return df.select(*schema.names).to(schema)
