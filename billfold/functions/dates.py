"""Date, timestamp and date range helpers. All dates are in UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    floor,
    lag,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from billfold.domain import RANGE_DAYS

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_AND_OFFSET_PATTERN = r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date. Return null for anything else, even formats that a cast accepts."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp with an offset or Z. Return null for anything else."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_AND_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def midnight(day: date) -> datetime:
    """Return the datetime at midnight UTC on `day`."""
    return datetime.combine(day, time.min, UTC)


def start_of_day(day: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day).cast("bigint") * MICROS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return (pmod(unix_seconds(timestamp), 86_400) / 3_600).cast("int")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def calendar_day_window(date_col: str, *keys: Column | str) -> WindowSpec:
    """Return a window whose `rangeBetween` offsets are in calendar days.

    Rows should be unique per key and date, so that partition size is bounded by the number of days.
    """
    return Window.partitionBy(*keys).orderBy(unix_date(date_col))


def previous_month_value(value: Column, *keys: str) -> Column:
    """Return the previous calendar month's value, or null. Rows must be unique per `keys` and `month`."""
    month_window = Window.partitionBy(*keys).orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    return when(is_consecutive, lag(value).over(month_window))


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. Empty if `last` is before `first`."""

    first: date
    last: date

    @classmethod
    def trailing(cls, as_of: date, days: int = RANGE_DAYS) -> Self:
        """Return `as_of` plus the preceding `days` days, matching a dashboard's "last 30 days" filter."""
        return cls(as_of - timedelta(days), as_of)

    @classmethod
    def spanning(cls, start: datetime, end: datetime) -> Self:
        """Return the UTC date range covering `start` to `end`, treating naive datetimes as UTC."""
        return cls(
            *((dt.astimezone(UTC) if dt.tzinfo else dt).date() for dt in (start, end))
        )

    @classmethod
    def month_before_run(cls, run_date: date) -> Self:
        """Return a daily run's AWS request range: month to date, excluding `run_date` (empty on the 1st)."""
        return cls(run_date.replace(day=1), run_date - timedelta(1))

    @classmethod
    def month(cls, day: date) -> Self:
        """Return the full calendar month containing `day`."""
        first = day.replace(day=1)
        return cls(first, (first + timedelta(31)).replace(day=1) - timedelta(1))

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return max((self.last - self.first).days + 1, 0)

    def previous(self) -> Self:
        """Return the immediately preceding range of the same length."""
        return type(self)(self.first - timedelta(self.days), self.first - timedelta(1))

    def has_day(self, column: str) -> Column:
        """Return a range predicate on a date column."""
        return col(column).between(lit(self.first), lit(self.last))

    def has_instant(self, column: str) -> Column:
        """Return a range predicate on a timestamp column that can be pushed down to the file scan."""
        end = datetime.combine(self.last, time.max, UTC)
        return col(column).between(
            timestamp_literal(midnight(self.first)), timestamp_literal(end)
        )
