"""Date arithmetic on timestamps without a time zone.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert such values through the session
time zone, which shifts those that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_day(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def format_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return to_day(timestamp).cast("string")


def format_year(year: ColumnOrName) -> Column:
    """Format an integer year as a four-digit string, preserving nulls."""
    return F.when(F.isnotnull(year), F.format_string("%04d", year))


def seconds_interval(seconds: int) -> Column:
    """Return a day-time interval of ``seconds`` that can be added to a timestamp."""
    return F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")
