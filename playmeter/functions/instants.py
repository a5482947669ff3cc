"""Helpers for timestamps, UTC dates and fixed-width time slots.

Everything is computed from microseconds since the epoch, so results do not depend on the session
time zone.
"""

import logging
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta, tzinfo
from functools import cache
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmeter.functions.columns import ColumnOrName
from playmeter.functions.exact import (
    ceil_div,
    floor_div,
    decimal_div,
    truncated_div,
    wide_sum,
)

log = logging.getLogger(__name__)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_utc_date(ts: datetime) -> date:
    """Return the UTC date of a datetime."""
    return ts.astimezone(UTC).date()


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def timestamp_lit(ts: datetime) -> Column:
    """Create a timestamp literal. Unlike ``lit``, this rejects naive datetimes."""
    if ts.tzinfo is None:
        raise ValueError(f"{ts} has no time zone, so it names no instant")
    return F.timestamp_micros(F.lit(to_micros(ts - EPOCH)))


def slot_index(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the slot containing the timestamp, counting slots of ``width`` from the epoch."""
    return floor_div(F.unix_micros(ts), to_micros(width))


def ceil_slot_index(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the first slot that starts at or after the timestamp."""
    return ceil_div(F.unix_micros(ts), to_micros(width))


def slot_start(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the slot at ``index``."""
    return F.timestamp_micros(index.cast("bigint") * to_micros(width))


def floor_to_slot(ts: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to the start of its slot."""
    return slot_start(slot_index(ts, width), width)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(slot_index(ts, DAY).cast("int"))


def in_date_range(ts: Column, start: date, end: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range. Supports Parquet predicate pushdown."""
    return ts.between(
        timestamp_lit(start_of_day(start)),
        timestamp_lit(start_of_day(end) + (DAY - MICROSECOND)),
    )


def in_dates(date_col: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether a date is one of ``dates``."""
    return F.unix_date(date_col).isin([(day - EPOCH.date()).days for day in dates])


def add_duration(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp as elapsed time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed minutes, truncated toward zero."""
    return truncated_div(micros_between(start, end), to_micros(MINUTE))


def rounded_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed minutes, rounded to one decimal place."""
    return decimal_div(micros_between(start, end), to_micros(MINUTE), "decimal(14,1)")


def mean_duration(duration_micros: Column, unit: timedelta, result_type: str) -> Column:
    """Aggregate microsecond durations into their exact mean, expressed in ``unit`` and cast to ``result_type``."""
    count = F.count(duration_micros).cast("decimal(19,0)")
    return decimal_div(wide_sum(duration_micros), count * to_micros(unit), result_type)


@cache
def display_zone(name: str) -> tzinfo:
    """Look up a time zone, falling back to UTC so that an invalid setting cannot block a notification."""
    try:
        return ZoneInfo(name)
    except (ZoneInfoNotFoundError, ValueError, OSError):
        log.warning("%r is no time zone, so times are shown in UTC", name)
        return UTC


def format_local_time(
    ts: ColumnOrName, zone: str, pattern: str = "dd/MM HH:mm"
) -> Column:
    """Format a timestamp as local time in ``zone``."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.date_format(
        F.convert_timezone(F.lit("UTC"), F.lit(str(display_zone(zone))), utc_ntz),
        pattern,
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset or Z, returning null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(
        text.rlike(_ISO_INSTANT),
        F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")),
    )
