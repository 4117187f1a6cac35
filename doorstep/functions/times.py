"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600
_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{microseconds(duration)} microseconds"


def shifted(time: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to a timestamp, unaffected by daylight saving in the session time zone."""
    return F.timestamp_micros(F.unix_micros(time) + microseconds(offset))


def time_slot(time: Column | str, duration: timedelta) -> Column:
    """Bucket ``time`` into slots of ``duration`` and return the slot index since the epoch."""
    return F.floor(F.unix_seconds(time) / duration.total_seconds())


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional minutes from ``start`` to ``end``, truncating both to seconds first."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / 60.0


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(time_slot(time, timedelta(days=1)).cast("int"))


def utc_hour(time: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(time), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_weekday(time: Column | str) -> Column:
    """Return the full English weekday name, e.g. ``Monday``."""
    return F.lit(_WEEKDAYS)[F.weekday(utc_date(time))]


def iso_seconds(time: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, e.g. ``2025-03-26T11:05:09``."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))
