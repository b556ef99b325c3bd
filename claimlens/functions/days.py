"""Date helpers and date range filters."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, lit, to_date, trunc

ONE_DAY = timedelta(days=1)

_OUTPUT_NAME_FORMAT = "'scored_dataset_'yyyy_MM_dd"


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time, captured at call time, as a ``timestamp_ntz``."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def start_of_week(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def output_name(score_date: Column) -> Column:
    """Return the name of the scored dataset for ``score_date``."""
    return date_format(score_date, _OUTPUT_NAME_FORMAT)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``; None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def days_before(self) -> "DayRange":
        """Shift the range back one day, to the days processed by nightly runs on these dates."""
        return DayRange(
            self.first and self.first - ONE_DAY, self.last and self.last - ONE_DAY
        )

    def listed(self) -> list[date] | None:
        """Return every date in the range, or None if either end is unbounded."""
        if not (self.first and self.last):
            return None
        return [
            self.first + n * ONE_DAY for n in range((self.last - self.first).days + 1)
        ]

    def covers(self, timestamp: Column | str) -> Column:
        """Check that ``timestamp`` is in range, using plain comparisons for predicate pushdown."""
        timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
        in_range = lit(True)
        if self.first:
            in_range &= timestamp >= start_of_day(self.first)
        if self.last:
            in_range &= timestamp < start_of_day(self.last + ONE_DAY)
        return in_range


ALL_DAYS = DayRange()
