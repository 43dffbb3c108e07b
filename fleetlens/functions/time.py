"""Time columns: reading event times and cutting them into buckets.

Buckets are computed from epoch microseconds, so they are UTC buckets
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zone designator right after a time of day: Z, +hh, +hhmm or +hh:mm.
_ZONE_AFTER_TIME = r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

_UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 7 * 86400,
}


#: The last millisecond of the year 9999.
LAST_MILLIS = 253_402_300_799_999


def interval_seconds(granularity: str | int) -> int:
    """Seconds in a granularity such as ``"minute"``, ``"10 minutes"`` or ``"1 hour"``."""
    if isinstance(granularity, int):
        return granularity
    parts = granularity.strip().lower().split()
    count, unit = (1, parts[0]) if len(parts) == 1 else (int(parts[0]), parts[1])
    unit = unit.rstrip("s") if unit not in _UNIT_SECONDS else unit
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"unknown granularity {granularity!r}")
    return count * _UNIT_SECONDS[unit]


def parse_event_time(text: Column) -> Column:
    """Event time from text: ISO-8601 with a zone or ``Z``, a bare
    ``yyyy-MM-dd HH:mm:ss`` read as UTC, or all digits meaning epoch
    milliseconds. Null, empty or unreadable text gives null, and so do a time of
    day without a date and numbers past the year 9999."""
    trimmed = F.trim(text)
    digits = trimmed.rlike(r"^[0-9]+$")
    number = trimmed.try_cast("bigint")
    millis = F.timestamp_millis(F.when(number <= LAST_MILLIS, number))
    with_zone = F.when(trimmed.rlike(_ZONE_AFTER_TIME), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    iso = with_zone.try_cast("timestamp")
    return F.when(digits, millis).when(trimmed.rlike(r"^[0-9]{4}-[0-9]"), iso)


def millis_time(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(millis)


def utc_text(ts: Column) -> Column:
    """``ts`` in UTC as ``yyyy-MM-dd HH:mm:ss``, whatever the session's time zone and its clock changes."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (start + F.make_dt_interval(secs=F.unix_seconds(ts))).cast("string")


def bucket_start(ts: Column, granularity: str | int = "minute") -> Column:
    """Start of the UTC bucket of width ``granularity`` holding ``ts``."""
    width = interval_seconds(granularity) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_end(ts: Column, granularity: str | int = "minute") -> Column:
    """End (exclusive) of the UTC bucket holding ``ts``."""
    width = interval_seconds(granularity) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)) + F.lit(width))


def block_number(ts: Column, granularity: str | int) -> Column:
    """Index of the UTC bucket holding ``ts``, as a long."""
    width = interval_seconds(granularity) * 1_000_000
    return F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint")
