"""Preserve export columns that no schema declares, and compute column statistics for the loaded tables."""

import re
from collections.abc import Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.operators.reshape import union_tables
from askmill.sources.export import QUARANTINE_COLUMNS, read_headers
from askmill.sources.loader import LoadedExport
from askmill.sources.schemas import EXPORT_SOURCES, TEXT, ExportSource, build_schema
from askmill.sources.site import TABLE_PARTITION


def with_extra_columns(
    records: DataFrame, sources: Sequence[ExportSource] = EXPORT_SOURCES
) -> list[ExportSource]:
    """Return the sources extended with a string column for each undeclared name in a loadable header.

    Header names are matched exactly. New columns use snake case like the declared ones, so ``Body``
    becomes ``body``. Name collisions are resolved with a numeric suffix.
    """
    has_required = F.lit(False)
    for source in sources:
        missing_headers = F.array_except(
            F.lit([source.header_of(name) for name in source.required]), "names"
        )
        has_required |= (F.col("source_table") == source.name) & (
            F.size(missing_headers) == 0
        )
    source_headers = (
        read_headers(records)
        .filter(has_required)
        .select("source_table", F.explode("names"))
        .distinct()
        .collect()
    )
    return [
        _extend_source_schema(
            source,
            {
                header
                for source_name, header in source_headers
                if source_name == source.name and header
            },
        )
        for source in sources
    ]


def compute_column_stats(loaded_export: LoadedExport) -> DataFrame:
    """Return each stored column's header name, type, and row, non-null, distinct and character counts."""
    return union_tables(
        _compute_source_stats(loaded_export, source) for source in loaded_export.sources
    )


def _extend_source_schema(
    source: ExportSource, observed_headers: set[str]
) -> ExportSource:
    header_by_column = {name: source.header_of(name) for name in source.kinds}
    extra_columns = {}
    for header in sorted(observed_headers - set(header_by_column.values())):
        base_name = (
            re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W+", "_", header, flags=re.ASCII)
            .strip("_")
            .lower()
            or "column"
        )
        candidates = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        name = next(
            name
            for name in candidates
            if name not in (*header_by_column, *QUARANTINE_COLUMNS, TABLE_PARTITION)
        )
        header_by_column[name], extra_columns[name] = header, TEXT
    return replace(
        source,
        schema=build_schema(extra_columns, after=source.schema),
        header_of=header_by_column.__getitem__,
    )


def _compute_source_stats(
    loaded_export: LoadedExport, source: ExportSource
) -> DataFrame:
    char_count_exprs = {
        name: f"coalesce(sum(length(`{name}`)), 0)"
        for name in source.columns_of("string")
    }
    stats_sql = ", ".join(f"""named_struct(
            'source_table', :source, 'column_name', :header_{name}, 'stored_type', '{data_type}',
            'stored_rows', count(*), 'filled_rows', count(`{name}`), 'distinct_values', count(DISTINCT `{name}`),
            'characters', bigint({char_count_exprs.get(name, "NULL")})
        )""" for name, data_type in source.kinds.items())
    header_params = {f"header_{name}": source.header_of(name) for name in source.kinds}
    return loaded_export.spark.sql(
        f"SELECT inline(figures) FROM (SELECT array({stats_sql}) AS figures FROM IDENTIFIER(:table))",
        args={
            "source": source.name,
            "table": loaded_export.names[source.table],
            **header_params,
        },
    )
