"""Read CSV files as numbered records and write DataFrames as CSV files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.records import (
    first_record,
    split_if_unclosed,
    split_records,
    strip_line_ending,
)
from askmill.sources.csv_lines import records_from_lines
from askmill.sources.export_files import (
    CSV_EXTENSIONS,
    has_extension,
    list_files,
    infer_source_from_path,
)
from askmill.sources.folders import escape_glob_path
from askmill.sources.schemas import IS_HEADER, IS_LOOSE, LAYOUT_KEY, header_name

WHOLE_FILE_BYTES = 16 * 1024 * 1024

_EMPTY_FILE_CONTENTS = ["", "\N{BYTE ORDER MARK}"]


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    source: str | None = None,
    endings: Sequence[str] = CSV_EXTENSIONS,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return one row per CSV record under ``paths``, in the ``export_records`` schema with its optional columns.

    Unless ``source`` is given, it is inferred from each file's path; ``find_gaps`` reports files that
    match no source. Invalid UTF-8 is replaced. From an unclosed quote to the end of the file, each
    line becomes a separate record, all of which the loader rejects.

    Files up to ``whole_file_bytes`` are split in one pass. Larger or compressed files take two passes,
    which can distribute even a single large file across many tasks. Both paths yield the same records.
    """

    def resolve_source(file_name: Column) -> Column:
        return F.lit(source) if source else infer_source_from_path(file_name)

    path = F.col("_metadata.file_path")
    content = F.make_valid_utf8("value")
    input_paths = [paths] if isinstance(paths, str) else list(paths)
    matches_extension = has_extension(path, endings)
    is_small = (F.col("_metadata.file_size") <= whole_file_bytes) & ~has_extension(
        path, [".gz", ".bz2"]
    )

    contents = spark.read.text(
        input_paths, wholetext=True, recursiveFileLookup=True
    ).filter(matches_extension & is_small)
    files = (
        contents.filter(~F.col("value").isin(_EMPTY_FILE_CONTENTS))
        .select(path, content)
        .toDF("file_name", "content")
    )
    records = _records_from_contents(files, resolve_source)

    # Collect the paths, since a path filter would be evaluated per line. They are a subset of Spark's own file listing.
    if (
        large_files := list_files(spark, input_paths)
        .filter(matches_extension & ~is_small)
        .collect()
    ):
        raw_lines = spark.read.text(
            [escape_glob_path(file.path) for file in large_files], lineSep="\n"
        )
        lines = raw_lines.select(path, "_metadata.file_block_start", content).toDF(
            "file_name", "block", "line"
        )
        large_file_records = records_from_lines(lines, resolve_source)
        records = records.unionByName(
            large_file_records.withColumn(LAYOUT_KEY, F.col("file_name"))
        )

    return records.select(
        "file_name",
        F.col("record_no").cast("bigint"),
        "source_table",
        strip_line_ending(F.col("csv_text")).alias("csv_text"),
        LAYOUT_KEY,
        IS_LOOSE,
        IS_HEADER,
    )


def write_csv(df: DataFrame, folder: str, *, records_per_file: int = 100_000) -> None:
    """Write a DataFrame to a new folder as CSV files that the loader can read back losslessly."""
    renamed_df = df.toDF(*map(header_name, df.columns))
    renamed_df.write.options(
        header=True,
        escape='"',
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=records_per_file,
    ).csv(folder)


def _records_from_contents(
    files: DataFrame, resolve_source: Callable[[Column], Column]
) -> DataFrame:
    """Split the full ``content`` of each ``file_name`` into numbered records.

    Headers get their own branch of the union, so header-only queries avoid splitting whole files.
    """
    content = F.col("content")
    raw_records = F.col("pieces")
    record_no = F.col("record_no")
    files_with_header = files.withColumns(
        {
            "source_table": resolve_source(F.col("file_name")),
            "first": first_record(content),
        }
    )
    files_with_header = files_with_header.withColumn(LAYOUT_KEY, F.md5("first"))
    file_columns = ["file_name", "source_table", LAYOUT_KEY]
    headers = files_with_header.select(
        *file_columns,
        F.lit(0).alias("record_no"),
        split_if_unclosed(F.col("first"))[0].alias("csv_text"),
    )

    last_index = F.size(raw_records) - 1
    record_texts = F.concat(
        F.slice(raw_records, 1, last_index), split_if_unclosed(raw_records[last_index])
    )
    split_files = files_with_header.select(
        *file_columns, split_records(content).alias("pieces")
    ).withColumn("last_no", last_index)
    # Explode the expression directly. For a named column, Spark would infer a non-empty filter and split each file twice more.
    data_records = split_files.select(
        *file_columns,
        "last_no",
        F.posexplode(record_texts).alias("record_no", "csv_text"),
    ).filter(record_no > 0)
    data_records = data_records.withColumns(
        {IS_LOOSE: record_no > F.col("last_no"), IS_HEADER: F.lit(False)}
    ).drop("last_no")
    return headers.withColumns(
        {IS_LOOSE: F.lit(False), IS_HEADER: F.lit(True)}
    ).unionByName(data_records)
