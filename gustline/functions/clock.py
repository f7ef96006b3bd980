"""Timestamp conversion, parsing and formatting, independent of the session time zone.

Local (wall-clock) times are represented as seconds since 1970-01-01 00:00:00 local time.
"""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.numbers import floor_div, floor_to

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def datetime_to_seconds(dt: datetime) -> int:
    """Convert a datetime to wall-clock seconds, normalising timezone-aware values to UTC."""
    return calendar.timegm(dt.utctimetuple())


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_to_timestamp_ntz(seconds: Column) -> Column:
    """Convert wall-clock seconds to a timestamp without time zone."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def timestamp_ntz_to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to wall-clock seconds."""
    return (timestamp - _epoch()).cast("bigint")


def seconds_to_date(seconds: Column) -> Column:
    """Convert wall-clock seconds to a date."""
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def utc_to_local_seconds(utc_seconds: Column, zone: Column | str) -> Column:
    """Convert UTC epoch seconds to wall-clock seconds in ``zone``."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(utc_seconds), zone))


def local_to_utc_seconds(local_seconds: Column, zone: Column | str) -> Column:
    """Return the earliest UTC epoch seconds for a local time, provided it exists in ``zone``."""
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(local_seconds), zone))


def format_local_time(timestamp: Column, zone: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``zone``, truncating fractional seconds."""
    return seconds_to_timestamp_ntz(
        utc_to_local_seconds(F.unix_seconds(timestamp), zone)
    ).cast("string")


def parse_local_seconds(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` to wall-clock seconds, returning null if invalid."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        timestamp_ntz_to_seconds(text.try_cast("timestamp_ntz")),
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse a string's leading date, if any. Used to partition stores keyed by timestamp string."""
    day = F.substring(text, 1, 10).try_cast("date")
    return F.when(day.between("0001-01-01", "9999-12-31"), day)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return seconds_to_date(F.unix_seconds(timestamp))


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(timestamp), HOUR))


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing a timestamp, counted from the epoch."""
    return floor_div(F.unix_seconds(timestamp), bucket_seconds)
