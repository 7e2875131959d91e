"""Distributed comparison of two DataFrames."""

from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.operators.running import with_row_number


class SchemaMismatch(ValueError):
    """Raised when rows cannot be compared because column names, order or types differ."""


@dataclass(frozen=True)
class Comparison:
    """A null-safe multiset comparison of two tables: duplicates count and row order is ignored."""

    left: DataFrame
    right: DataFrame

    @cached_property
    def schema_mismatches(self) -> list[str]:
        """One message for each column position at which the names or types differ."""
        column_pairs = zip_longest(
            self.left.dtypes, self.right.dtypes, fillvalue=("no", "column")
        )
        return [
            f"column {position}: left has {' '.join(left)}, right has {' '.join(right)}"
            for position, (left, right) in enumerate(column_pairs, start=1)
            if left != right
        ]

    def differences(self) -> DataFrame:
        """Return each distinct row whose count differs between the tables.

        ``side`` names the table with more occurrences (left or right) and ``surplus`` is the difference.
        Both tables go through one pre-aggregated shuffle, in which matching rows cancel out.
        """
        if self.schema_mismatches:
            raise SchemaMismatch("; ".join(self.schema_mismatches))
        # Rename columns by position to avoid duplicate names and special characters.
        value_cols = [f"value_{position}" for position in range(len(self.left.columns))]
        left = self.left.toDF(*value_cols).withColumn("weight", F.lit(1))
        right = self.right.toDF(*value_cols).withColumn("weight", F.lit(-1))
        count_diff = F.col("balance")
        return (
            left.union(right)
            .groupBy(*value_cols)
            .agg(F.sum("weight").alias("balance"))
            .filter(count_diff != 0)
            .select(
                *value_cols,
                F.when(count_diff > 0, "left").otherwise("right"),
                F.abs(count_diff),
            )
            .toDF(*self.left.columns, "side", "surplus")
        )

    def is_equal(self) -> bool:
        """Return whether the schemas match and no rows differ."""
        return not self.schema_mismatches and self.differences().isEmpty()


def compare_tables(
    left: DataFrame, right: DataFrame, *, ordered: bool = False
) -> Comparison:
    """Compare two tables. With ``ordered``, each row's ``position`` is compared as well."""
    if ordered:
        left = with_row_number(left)
        right = with_row_number(right)
    return Comparison(left, right)


def verdict(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return a one-row summary of an ordered comparison, including ``left_rows`` and ``right_rows``.

    ``verdict`` is the first that applies: ``columns`` (names, order or types differ), ``rows`` (the
    tables differ as multisets), ``order`` (only row order differs) or ``equal``. If the schemas match,
    ``differing_positions`` counts the positions at which the rows differ or only one table has a
    row, and ``first_difference`` is the first such position (1-based).
    """
    num_diffs = first_diff = None
    if Comparison(left, right).schema_mismatches:
        status = "columns"
    else:
        value_cols = [f"value_{position}" for position in range(len(left.columns))]
        comparison = compare_tables(
            left.toDF(*value_cols), right.toDF(*value_cols), ordered=True
        )
        num_diffs, first_diff = (
            comparison.differences()
            .agg(F.count_distinct("position"), F.min("position"))
            .first()
        )
        left, right = comparison.left.select(*value_cols), comparison.right.select(
            *value_cols
        )
        status = (
            "equal"
            if not num_diffs
            else "order" if Comparison(left, right).is_equal() else "rows"
        )
    summary = {
        "left_rows": left.count(),
        "right_rows": right.count(),
        "verdict": status,
    }
    summary |= {"differing_positions": num_diffs, "first_difference": first_diff}
    return left.sparkSession.range(0, 1, numPartitions=1).select(
        *(
            F.lit(value).cast("string" if name == "verdict" else "bigint").alias(name)
            for name, value in summary.items()
        )
    )
