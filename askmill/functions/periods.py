"""Classification of timestamps into before, during and after periods."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, as_column

BEFORE = "before"
DURING = "during"
AFTER = "after"
UNDATED = "undated"
PERIOD_NAMES = (BEFORE, DURING, AFTER)


@dataclass(frozen=True)
class Periods:
    """Reporting periods defined by whole calendar years."""

    during: tuple[int, ...]
    after: tuple[int, ...]

    def label(self, timestamp: ColumnOrName) -> Column:
        """Return the period label as defined by the vote reports.

        ``before`` is the default for anything unlisted, including later years and null timestamps.
        """
        year = F.year(timestamp)
        return (
            F.when(year.isin(*self.during), DURING)
            .when(year.isin(*self.after), AFTER)
            .otherwise(BEFORE)
        )

    def strict_label(self, timestamp: ColumnOrName) -> Column:
        """Return the period label, with ``before`` for earlier years and null for other unlisted dates."""
        year = F.year(timestamp)
        is_covered = (year < min(self.during)) | year.isin(*self.during, *self.after)
        return F.when(is_covered, self.label(timestamp))


# Default for all period reports: the pandemic years and the following year.
COVID_PERIODS = Periods(during=(2019, 2020, 2021), after=(2022,))


def span_label(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Label a timestamp ``before``, ``during`` or ``after`` ``[start, end)``, or ``undated`` if null."""
    if end < start:
        raise ValueError(f"The span ends at {end}, before it starts at {start}.")
    timestamp_column = as_column(timestamp)
    return (
        F.when(timestamp_column.isNull(), UNDATED)
        .when(timestamp_column < _timestamp_ntz_literal(start), BEFORE)
        .when(timestamp_column < _timestamp_ntz_literal(end), DURING)
        .otherwise(AFTER)
    )


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
