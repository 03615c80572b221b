"""UTC date and time arithmetic, independent of the session time zone, and strict parsers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from tillhouse.functions.comparison import any_of

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Reject year 0000, which Spark accepts but is not a valid calendar year.
_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T]|\z)"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime.

    Collecting timestamps as microseconds avoids conversion to the Python process's time zone.
    """
    return EPOCH + timedelta(microseconds=epoch_micros)


def day_number(day: date) -> int:
    """Return the number of days from the epoch to `day`."""
    return (day - EPOCH.date()).days


def from_epoch_day(epoch_day: int) -> date:
    """Convert days since the epoch to a date, clamped to Python's supported date range."""
    return (
        EPOCH.date()
        + min(max(epoch_day, day_number(date.min)), day_number(date.max)) * DAY
    )


def expand_dates(dates: Iterable[date], *offsets: int) -> set[date]:
    """Return `dates` plus each date shifted by each of the `offsets`, in days."""
    return {
        from_epoch_day(day_number(day) + offset)
        for day in dates
        for offset in (0, *offsets)
    }


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Check whether a non-null date is in `dates`, after clamping it as `from_epoch_day` does."""
    min_day, max_day = (lit(day_number(bound)) for bound in (date.min, date.max))
    return least(greatest(unix_date(day), min_day), max_day).isin(
        *map(day_number, dates)
    )


def may_overlap_dates(start: Column, end: Column, dates: Iterable[date]) -> Column:
    """Build a pushdown-friendly predicate matching every interval that overlaps one of `dates`.

    It uses one range per month, from the earliest to the latest of that month's `dates`, so false
    positives are possible.
    """
    predicates = []
    for _, month_dates in groupby(sorted(dates), lambda day: (day.year, day.month)):
        epoch_days = list(map(day_number, month_dates))
        bounds = epoch_days[0], epoch_days[-1] + 1
        lower, upper = (
            timestamp_micros(lit(epoch_day * to_micros(DAY))) for epoch_day in bounds
        )
        # Out-of-range dates are clamped to `date.min` and `date.max`, so leave those ends unbounded.
        has_min_date = epoch_days[0] == day_number(date.min)
        has_max_date = epoch_days[-1] == day_number(date.max)
        predicates.append(
            ((end >= lower) | has_min_date) & ((start < upper) | has_max_date)
        )
    return any_of(predicates)


def utc_today() -> date:
    """Return today's date in UTC."""
    return datetime.now(UTC).date()


def time_bucket(instant: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of `bucket_size` that contains `instant`."""
    return floor_divide(unix_micros(instant), to_micros(bucket_size))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return timestamp_micros(unix_micros(instant) + to_micros(offset))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(time_bucket(instant, HOUR) * to_micros(HOUR))


def start_of_day(day: Column | str) -> Column:
    """Return midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(day).cast("long") * to_micros(DAY))


def month_start(day: Column | str) -> Column:
    """Return midnight UTC on the first day of a date's month."""
    return start_of_day(trunc(day, "month"))


def read_day(text: Column) -> Column:
    """Parse a year-month-day string as a date; null if it is not a valid date.

    Accepts surrounding spaces, unpadded months and days, and any suffix after a space or `T`.
    A plain cast would also accept partial dates such as `2026` and `2026-03`.
    """
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def read_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an explicit UTC offset; null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
