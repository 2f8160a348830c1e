"""Derive dates, hours and weeks from timestamps in the business time zone.

Spark's ``to_date``, ``hour`` and ``date_trunc`` depend on the session time zone. These expressions
use epoch microseconds instead, so results are the same in any session.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
)

from daybook.schema import BUSINESS_ZONE

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", floor_to_multiple(number, divisor), lit(divisor))


def bucket_start(time: Column | str, width_us: int) -> Column:
    """Return the start of the epoch-aligned bucket containing ``time``."""
    return timestamp_micros(floor_to_multiple(unix_micros(time), width_us))


def hour_start(time: Column | str = "event_time") -> Column:
    """Truncate ``time`` to the hour."""
    return bucket_start(time, HOUR_US)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def _wall_clock_micros(time: Column | str, zone: str) -> Column:
    return unix_micros(from_utc_timestamp(time, zone))


def local_day(time: Column | str = "event_time", zone: str = BUSINESS_ZONE) -> Column:
    """Return the calendar date of ``time`` in ``zone``. Midnight belongs to the new day."""
    return date_from_unix_date(
        floor_div(_wall_clock_micros(time, zone), DAY_US).cast("int")
    )


def storage_day(time: Column | str = "event_time") -> Column:
    """Return an event's partition date in the business time zone. ``time`` must not be null.

    Dates are clamped to years 1 to 9999, which every reader supports. Valid timestamps that a UTC
    offset shifts outside this range go into the first or last partition.
    """
    return greatest(
        least(local_day(time), expr("DATE '9999-12-31'")), expr("DATE '0001'")
    )


def day_literal(day: date) -> Column:
    """Build a date literal that is correct for any year."""
    return date_from_unix_date(lit((day - _EPOCH.date()).days))


def add_days(day: date, days: int) -> date:
    """Add ``days`` to ``day``, clamping the result to the supported date range."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def local_hour(time: Column | str = "event_time", zone: str = BUSINESS_ZONE) -> Column:
    """Return the hour of the day (0 to 23) in ``zone``."""
    return pmod(floor_div(_wall_clock_micros(time, zone), HOUR_US), lit(24)).cast("int")


def local_week(time: Column | str = "event_time", zone: str = BUSINESS_ZONE) -> Column:
    """Return the start date (Monday) of the week containing ``time`` in ``zone``."""
    return trunc(local_day(time, zone), "week")


def start_of_day(day: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Return the timestamp at which ``day`` starts in ``zone``."""
    return to_utc_timestamp(timestamp_micros(unix_date(day) * lit(DAY_US)), zone)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are rejected as ambiguous."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp} has no time zone")
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return timestamp_micros(lit(to_micros(timestamp)))
