"""Date and time expressions. All use wall-clock times and ignore the session time zone."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.values import as_column

# The holiday season is all of December. The labels are the time dimension's holiday_flag values.
HOLIDAY_MONTH = 12
HOLIDAY, REGULAR = "Holiday", "Regular"


def year(timestamp: Column | str) -> Column:
    return F.year(timestamp).cast("long").alias("year")


def month(timestamp: Column | str) -> Column:
    return F.month(timestamp).cast("long").alias("month")


def date(timestamp: Column | str) -> Column:
    return F.to_date(timestamp).alias("date")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the day of the week, where Monday is 0 and Sunday is 6."""
    return F.weekday(timestamp).cast("long").alias("day_of_week")


def hour_of_day(timestamp: Column | str) -> Column:
    return F.hour(timestamp).cast("long").alias("hour_of_day")


def is_holiday(timestamp: Column | str) -> Column:
    return F.month(timestamp) == HOLIDAY_MONTH


def calendar_columns(timestamp: Column | str) -> list[Column]:
    """Return the time dimension columns. A null timestamp is flagged as a regular day."""
    holiday_flag = (
        F.when(is_holiday(timestamp), HOLIDAY).otherwise(REGULAR).alias("holiday_flag")
    )
    return [
        date(timestamp),
        day_of_week(timestamp),
        month(timestamp),
        year(timestamp),
        holiday_flag,
    ]


def month_index(
    year_col: Column | str = "year", month_col: Column | str = "month"
) -> Column:
    """Return a month index in which consecutive months differ by one, even across years."""
    return as_column(year_col) * 12 + as_column(month_col)


def seconds_between(start: str, end: str) -> Column:
    """Return the exact duration in seconds, negative if ``end`` precedes ``start``."""
    return (F.col(end) - F.col(start)).cast("decimal(20, 6)")


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, as stored in the lake's log tables."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: dt.datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def timestamp_from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", micros, timestamp_literal(dt.datetime(1970, 1, 1))
    )


def extract_nanos(timestamp_str: Column) -> Column:
    """Extract fractional digits 7-9 of a timestamp string, which a cast drops; null if all zero."""
    digits = F.regexp_extract(timestamp_str, r"\.[0-9]{6}([0-9]{1,3})", 1)
    return F.nullifzero(F.rpad(digits, 3, "0").cast("long"))


@dataclass(frozen=True)
class Span:
    """A date range, inclusive of both ends."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The span ends on {self.last}, before it starts on {self.first}."
            )

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> "Span":
        return cls(dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def months(self) -> int:
        """The number of calendar months that the span overlaps."""
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def holds_date(self, col_name: str = "date") -> Column:
        return F.col(col_name).between(self.first, self.last)

    def holds_time(self, col_name: str) -> Column:
        """Check that a timestamp is in the span, without a cast, to allow Parquet pushdown."""
        start = timestamp_literal(dt.datetime.combine(self.first, dt.time.min))
        end = timestamp_literal(dt.datetime.combine(self.last, dt.time.max))
        return F.col(col_name).between(start, end)

    def all_dates(self) -> Column:
        return F.sequence(F.lit(self.first), F.lit(self.last))
