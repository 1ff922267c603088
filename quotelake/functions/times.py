"""Date and time expressions that are independent of the session time zone.

Spark's ``date_format``, ``date_trunc`` and ``from_unixtime`` convert through the session time zone, which shifts any
value that falls in one of its daylight saving gaps.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    floor,
    hour,
    lit,
    minute,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

from quotelake.functions.columns import ColumnOrName, as_column

UTC = "UTC"

# ISO 8601: a date, then optionally a time, then optionally Z or an offset.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"

# Minimum and maximum epoch seconds for years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def utc_timestamp_lit(timestamp: datetime) -> Column:
    """Create a literal from a naive UTC datetime. ``lit`` would interpret it in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def from_epoch(offset: Column, unit: str = "SECOND") -> Column:
    """Convert an offset from the Unix epoch, measured in ``unit``, to a UTC timestamp."""
    return timestamp_add(unit, offset, utc_timestamp_lit(datetime(1970, 1, 1)))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse ISO 8601 text into a UTC timestamp, assuming UTC if it has no zone. Invalid input returns null."""
    text = as_column(text)
    with_zone = (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z"))
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00Z")))
    )
    with_seconds = regexp_replace(with_zone, r"([T ]\d{2}:\d{2})(?!:)", "$1:00")
    return from_epoch(
        unix_micros(with_seconds.try_cast("timestamp_ltz")), "MICROSECOND"
    )


def to_local_timestamp(timestamp: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to wall-clock time in ``zone``."""
    return (
        as_column(timestamp)
        if zone == UTC
        else convert_timezone(lit(UTC), lit(zone), timestamp)
    )


def to_local_date(timestamp: ColumnOrName, zone: str = UTC) -> Column:
    """Convert a UTC timestamp to a date in ``zone``."""
    return to_local_timestamp(timestamp, zone).cast("date")


def format_local_time(timestamp: ColumnOrName, zone: str = UTC) -> Column:
    """Format a UTC timestamp as 24-hour ``HH:mm:ss`` in ``zone``, truncating fractional seconds."""
    return substring(
        substring_index(to_local_timestamp(timestamp, zone).cast("string"), " ", -1),
        1,
        8,
    )


def epoch_to_local_date(seconds: Column, zone: str = UTC) -> Column:
    """Convert epoch seconds to a date in ``zone``. Values outside years 1 to 9999 return null."""
    local_date = (
        date_from_unix_date(floor(seconds / 86_400))
        if zone == UTC
        else to_local_date(from_epoch(seconds), zone)
    )
    return when(seconds.between(*_EPOCH_RANGE), local_date)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def floor_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return timestamp_add(
        "MINUTE",
        minute_of_day - minute_of_day % minutes,
        to_local_date(timestamp).cast("timestamp_ntz"),
    )
