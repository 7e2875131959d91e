"""Helpers that accept a Column or a column name, like Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def or_zero(column: ColumnOrName) -> Column:
    """Replace null with 0, for example in a count after an outer join."""
    return F.coalesce(column, F.lit(0))
