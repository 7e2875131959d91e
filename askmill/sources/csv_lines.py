"""Assemble the physical lines of large CSV files into records, in parallel and without shuffling them.

Whether a block starts inside a quoted field depends on the blocks before it. The first pass therefore
summarises each block for both cases, and only these summaries are combined per file. The second pass
splits each block into records within its partition. Only headers and records that cross a block
boundary are assembled separately, from the few lines retained by the first pass.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from askmill.functions.records import ends_in_quotes
from askmill.operators.joins import fits_broadcast, adaptive_lookup_join
from askmill.shipping import ship_library
from askmill.sources.csv_blocks import (
    BLOCK_KEY,
    PLAN_SCHEMA,
    RECORDS_SCHEMA,
    SUMMARY_SCHEMA,
    cut_in_place,
    plan_file,
    summarise,
)
from askmill.sources.schemas import IS_HEADER
from askmill.workspace import checkpoint

# Maximum number of lines the first pass retains at each block boundary. If a record needs more, or
# spans a whole block, its lines are fetched in an extra pass.
MARGIN_LINES = 2_000


def records_from_lines(
    lines: DataFrame, resolve_source: Callable[[Column], Column]
) -> DataFrame:
    """Build numbered records from a text scan with ``file_name``, ``block`` offset and ``line`` columns.

    Each line after an unclosed quote becomes a separate record, flagged with ``is_loose``.
    """
    ship_library(lines.sparkSession)
    line = F.col("line")
    lines = _pin_scan_partitions(lines).select(
        *BLOCK_KEY,
        F.monotonically_increasing_id().alias("mark"),
        line,
        ends_in_quotes(line, starts_in_quotes=False).alias("opens"),
        ends_in_quotes(line, starts_in_quotes=True).alias("stays_open"),
    )
    summaries = checkpoint(
        lines.mapInArrow(
            partial(summarise, margin_lines=MARGIN_LINES),
            from_arrow_schema(SUMMARY_SCHEMA),
        )
    )
    plans = (
        summaries.drop("margin")
        .groupBy("file_name")
        .applyInArrow(plan_file, from_arrow_schema(PLAN_SCHEMA))
    )
    plans = checkpoint(
        plans.withColumn("source_table", resolve_source(F.col("file_name")))
    )

    if fits_broadcast(plans):
        lines_with_plan = lines.join(F.broadcast(plans), BLOCK_KEY)
    else:
        lines_with_plan = (
            lines.repartition(*BLOCK_KEY)
            .join(plans, BLOCK_KEY)
            .sortWithinPartitions(*BLOCK_KEY, "mark")
        )
    interior_records = lines_with_plan.mapInArrow(
        cut_in_place, from_arrow_schema(RECORDS_SCHEMA)
    ).withColumn(IS_HEADER, F.lit(False))
    boundary_records = _assemble_boundary_records(lines, summaries, plans).withColumn(
        IS_HEADER, F.col("record_no") == 0
    )
    return interior_records.unionByName(boundary_records)


def _pin_scan_partitions(lines: DataFrame) -> DataFrame:
    """Plan the scan once to fix its partitions. Split sizes depend on the core count, which changes as executors scale."""
    spark, java_df = lines.sparkSession, lines._jdf
    scan_rdd = java_df.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(scan_rdd, java_df.schema(), False),
        spark,
    )


def _assemble_boundary_records(
    lines: DataFrame, summaries: DataFrame, plans: DataFrame
) -> DataFrame:
    line_no = F.col("line_no")
    in_head = line_no < F.col("head_end")
    in_tail = (line_no >= F.col("tail_start")) & (line_no < F.col("tail_end"))
    boundary_lines = checkpoint(
        summaries.select(*BLOCK_KEY, F.inline("margin"))
        .join(plans, BLOCK_KEY)
        .where(in_head | in_tail)
    )
    plans_with_counts = plans.join(
        boundary_lines.groupBy(*BLOCK_KEY).count(), BLOCK_KEY, "left"
    )
    incomplete_blocks = plans_with_counts.where(
        "head_end + tail_end - tail_start > coalesce(count, 0)"
    ).select(*plans.columns)
    if not incomplete_blocks.isEmpty():
        line_index = (
            F.row_number().over(Window.partitionBy(*BLOCK_KEY).orderBy("mark")) - 1
        )
        block_lines = adaptive_lookup_join(
            lines, incomplete_blocks, BLOCK_KEY, spread_by=["mark"]
        )
        fetched_lines = block_lines.withColumn("line_no", line_index).where(
            in_head | in_tail
        )
        boundary_lines = checkpoint(
            boundary_lines.join(incomplete_blocks, BLOCK_KEY, "anti").unionByName(
                fetched_lines.select(*boundary_lines.columns)
            )
        )

    record_no = (
        F.when(in_head, F.col("head_no")).otherwise(F.col("tail_no")).alias("record_no")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))[
        "line"
    ]
    return boundary_lines.groupBy("file_name", "source_table", record_no).agg(
        F.array_join(sorted_lines, "\n").alias("csv_text"),
        F.lit(False).alias("is_loose"),
    )
