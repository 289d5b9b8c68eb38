"""UTC timestamp arithmetic and formatting, independent of the session time zone."""

import time
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    hour,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

HOUR_PARTS = ("year", "month", "day", "hour")

Instant = Column | str


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def from_micros(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds.

    Timestamps are collected as epoch values because Spark returns timezone-naive datetimes.
    """
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def now() -> Column:
    """Return the current time as a literal, so its value is the same across queries."""
    return from_micros(time.time_ns() // 1000)


def shift(instant: Instant, delta: timedelta) -> Column:
    """Add ``delta`` to ``instant``."""
    return timestamp_micros(unix_micros(instant) + to_micros(delta))


def lookback_expiry(instant: Instant, lookback: timedelta) -> Column:
    """Return the time at which ``instant`` drops out of an inclusive lookback window."""
    return shift(instant, lookback + MICROSECOND)


def seconds_between(start: Instant, end: Instant) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def window_start(instant: Instant, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``instant``."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(duration)))


def window_index(instant: Instant, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``instant``, counted from the epoch."""
    return floor_divide(unix_micros(instant), to_micros(duration))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def to_utc_ntz(instant: Instant) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def _format_iso_seconds(instant: Instant) -> Column:
    return replace(to_utc_ntz(instant).cast("string").substr(1, 19), lit(" "), lit("T"))


def iso_seconds(instant: Instant) -> Column:
    """Format ``instant`` as ``2026-01-02T03:04:05Z``."""
    return concat(_format_iso_seconds(instant), lit("Z"))


def iso_micros(instant: Instant) -> Column:
    """Format ``instant`` as ``2026-01-02T03:04:05.000600+00:00``, omitting a zero fraction."""
    micros = pmod(unix_micros(instant), to_micros(SECOND))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        _format_iso_seconds(instant),
        when(micros > 0, fraction).otherwise(""),
        lit("+00:00"),
    )


def format_compact_timestamp(instant: Instant) -> Column:
    """Format ``instant`` as ``20260102T030405``."""
    return translate(_format_iso_seconds(instant), "-:", "")


def format_utc_date(instant: Instant) -> Column:
    """Format ``instant`` as ``2026-01-02``."""
    return to_utc_ntz(instant).cast("date").cast("string")


def hour_partition_columns(instant: Instant) -> dict[str, Column]:
    """Return the zero-padded year, month, day and hour partition columns for ``instant``."""
    date = format_utc_date(instant)
    return {
        "year": date.substr(1, 4),
        "month": date.substr(6, 2),
        "day": date.substr(9, 2),
        "hour": lpad(hour(to_utc_ntz(instant)).cast("string"), 2, "0"),
    }


def hour_partition_path() -> Column:
    """Return a row's Hive-style partition path, e.g. ``year=2026/month=01/day=02/hour=03``."""
    return concat_ws("/", *(concat(lit(f"{part}="), part) for part in HOUR_PARTS))


def short_hour_partition_path() -> Column:
    """Return a row's partition path without column names, e.g. ``2026/01/02/03``."""
    return concat_ws("/", *HOUR_PARTS)


def folder_hour(path: Column) -> Column:
    """Parse the hourly partition prefix of ``path`` into its start time, or null if invalid."""
    pattern = r"\Ayear=(\d{4})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/"
    iso_string = regexp_replace(path, f"(?s){pattern}.*", "$1-$2-$3T$4:00:00Z")
    return when(path.rlike(pattern), iso_string.try_cast("timestamp"))
