"""Parse CSV export records into typed rows and flag invalid records.

All functions take records in the ``export_records`` schema, as returned by ``csv_files.read_records``.
Columns are matched by exact header name, so column order may differ between a source's files.
"""

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.literals import parse_as
from askmill.functions.records import field_text, split_fields
from askmill.operators.joins import adaptive_lookup_join, with_group_totals
from askmill.sources.schemas import (
    EXPORT_RECORDS,
    EXPORT_SOURCES,
    IS_HEADER,
    IS_LOOSE,
    LAYOUT_KEY,
    USERS_CSV,
    ExportSource,
)
from askmill.workspace import checkpoint, materialize_to_parquet

# Validation failure reasons, in order of precedence. Only BAD_VALUE leaves the record loadable.
AFTER_OPEN_QUOTE = "after_open_quote"
MISSING_COLUMN = "missing_column"
BAD_QUOTING = "bad_quoting"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

RECORD_KEY = ["file_name", "record_no"]
QUARANTINE_COLUMNS = [*RECORD_KEY, "source_table", "reason", "csv_text"]
QUARANTINE_SCHEMA = "file_name STRING, record_no BIGINT, source_table STRING, reason STRING, csv_text STRING"


def is_loose(records: DataFrame) -> Column:
    """Return a boolean column marking records that are raw lines following an unclosed quote."""
    return F.col(IS_LOOSE) if IS_LOOSE in records.columns else F.lit(False)


def read_headers(records: DataFrame) -> DataFrame:
    """Return each file's column ``names``, skipping headers with malformed quoting."""
    names = F.transform(
        split_fields(F.col("csv_text")), lambda field: field_text(field)
    )
    headers = records.filter(
        IS_HEADER if IS_HEADER in records.columns else "record_no = 0"
    )
    return (
        headers.withColumn("names", names)
        .drop("record_no", "csv_text")
        .dropna(subset="names")
    )


def parse_records(records: DataFrame, sources: Sequence[ExportSource]) -> DataFrame:
    """Parse the data records of the given sources in one pass.

    The result has the four record columns plus ``row``, a struct of all the sources' typed columns;
    ``reason``, null for valid records; and ``is_loadable``. Empty or unparseable fields are null, as
    are columns missing from the record's source or file.
    """
    column_types = {
        name: data_type
        for source in sources
        for name, data_type in source.kinds.items()
    }
    data_types = sorted(set(column_types.values()))
    records = records.filter(
        F.col("source_table").isin([source.name for source in sources])
    )
    if LAYOUT_KEY not in records.columns:
        records = records.withColumn(LAYOUT_KEY, F.col("file_name"))
    data_records = records.filter(F.col("record_no") != 0)
    records_with_layout = adaptive_lookup_join(
        data_records.withColumn("fields", split_fields(F.col("csv_text"))),
        _build_header_layouts(records, sources, column_types),
        [LAYOUT_KEY, "source_table"],
        spread_by=RECORD_KEY,
        how="left",
    )

    # Parse all columns of a type in one array transform. An expression per column would generate a
    # method too large for the JVM to JIT-compile, which runs several times slower.
    parsed = records_with_layout.selectExpr(
        "*",
        *(
            f"transform(`{data_type}_places`, place -> get(fields, place)) AS `{data_type}_fields`"
            for data_type in data_types
        ),
    ).withColumns(
        {f"{data_type}_values": _parse_fields(data_type) for data_type in data_types}
    )
    typed_columns = [
        F.expr(f"get(`{data_type}_values`, get(slots, {index}))").alias(name)
        for index, (name, data_type) in enumerate(column_types.items())
    ]
    rejection_reason = (
        F.when(is_loose(records), AFTER_OPEN_QUOTE)
        .when(F.isnull("field_count"), MISSING_COLUMN)
        .when(F.isnull("fields"), BAD_QUOTING)
        .when(F.size("fields") != F.col("field_count"), FIELD_COUNT)
    )
    return parsed.select(
        *EXPORT_RECORDS.names,
        F.struct(*typed_columns).alias("row"),
        F.coalesce(
            rejection_reason,
            F.when(_has_unparseable_required_value(data_types), BAD_VALUE),
        ).alias("reason"),
        rejection_reason.isNull().alias("is_loadable"),
    )


def load_rows(
    records: DataFrame, *sources: ExportSource, keep: Sequence[str] = ()
) -> DataFrame:
    """Return all loadable records as typed rows, unioned by column name, with the ``keep`` columns first."""
    return parse_records(records, sources).filter("is_loadable").select(*keep, "row.*")


def load_users_with_copies(records: DataFrame) -> DataFrame:
    """Load the required user columns and add ``id_copies``, the number of rows with the same id.

    Duplicate ids produce duplicate users in the author reports, so check for them before running those.
    """
    users = checkpoint(load_rows(records, USERS_CSV.required_only(), keep=RECORD_KEY))
    users_with_counts = with_group_totals(
        users, ["id"], {"id_copies": F.count("*")}, spread_by=RECORD_KEY
    )
    return users_with_counts.drop(*RECORD_KEY)


def quarantine_invalid_records(
    records: DataFrame, folder: str, sources: Sequence[ExportSource] = EXPORT_SOURCES
) -> DataFrame:
    """Write records that are rejected or have an unparseable required value to a new folder, and return them."""
    parsed = parse_records(records, [source.required_only() for source in sources])
    return materialize_to_parquet(
        parsed.filter(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS), folder
    )


def _build_header_layouts(
    records: DataFrame, sources: Sequence[ExportSource], column_types: Mapping[str, str]
) -> DataFrame:
    """Return one row of field positions for each header that contains all required columns.

    ``<type>_places`` holds the field indices of the source's columns of that type, or -1 if missing.
    ``required_places`` does the same for the required columns. ``slots`` holds the index of each
    column in ``column_types`` within the array for its type.
    """
    data_types = sorted(set(column_types.values()))

    def build_source_spec(source: ExportSource) -> dict[str, list]:
        column_groups = {
            "required": source.required,
            **{data_type: source.columns_of(data_type) for data_type in data_types},
        }
        value_indices = [
            (
                column_groups[data_type].index(name)
                if name in column_groups[data_type]
                else -1
            )
            for name, data_type in column_types.items()
        ]
        return {
            "slots": value_indices,
            **{
                group: [*map(source.header_of, names)]
                for group, names in column_groups.items()
            },
        }

    source_specs = F.from_json(
        F.lit(
            json.dumps({source.name: build_source_spec(source) for source in sources})
        ),
        "MAP<STRING, MAP<STRING, ARRAY<STRING>>>",
    )
    position_exprs = [
        f"transform(wanted['{group}'], header -> int(array_position(names, header)) - 1) AS `{group}_places`"
        for group in ["required", *data_types]
    ]
    return (
        read_headers(records)
        .select(LAYOUT_KEY, "source_table", "names")
        .distinct()
        .withColumn("wanted", source_specs[F.col("source_table")])
        .selectExpr(
            LAYOUT_KEY,
            "source_table",
            "size(names) AS field_count",
            "CAST(wanted['slots'] AS ARRAY<INT>) AS slots",
            *position_exprs,
        )
        .filter(~F.array_contains("required_places", -1))
    )


def _parse_fields(kind: str) -> Column:
    parse = field_text if kind == "string" else partial(parse_as, kind=kind)
    return F.transform(
        f"{kind}_fields", lambda field: F.when(field != "", parse(field))
    )


def _has_unparseable_required_value(data_types: Sequence[str]) -> Column:
    conditions = [
        f"""size(filter(`{data_type}_values`, (value, slot) -> value IS NULL
            AND `{data_type}_fields`[slot] != '' AND array_contains(required_places, `{data_type}_places`[slot]))) > 0"""
        for data_type in data_types
        if data_type != "string"
    ]
    return F.expr(" OR ".join(conditions) or "false")
