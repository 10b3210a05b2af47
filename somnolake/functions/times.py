"""Timestamp, date and local time helpers that are independent of the session time zone."""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\+00:00|Z)?)? *\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A *{_DATE_PATTERN}{_TIME_PATTERN}[+-]\d\d(?::?\d\d)? *\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses an ISO-8601 string, assuming UTC if it has no offset. Invalid input yields null.

    The format is validated first because a plain cast also accepts strings such as ``22:41`` and fills in
    the current date. Nearly all inputs are in UTC. Those are parsed as ``timestamp_ntz``, which halves
    the cost by avoiding a time zone lookup for every value.
    """
    timestamp_ntz_sql = f"try_cast(substring_index({column}, '+', 1) AS timestamp_ntz)"
    return f"""CASE
        WHEN {column} RLIKE r'{_UTC_TIMESTAMP_PATTERN}' THEN timestamp_micros(({timestamp_ntz_sql} - {_EPOCH}) div INTERVAL 1 MICROSECOND)
        WHEN {column} RLIKE r'{_OFFSET_TIMESTAMP_PATTERN}' THEN try_cast({column} AS timestamp_ltz)
    END"""


def parse_timestamp(column: str) -> Column:
    """Parse a string column into timestamps; see ``parse_timestamp_sql``."""
    return F.expr(parse_timestamp_sql(column))


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return the given timestamp, or the current one if it is None. A fixed timestamp makes a run reproducible."""
    return F.current_timestamp() if timestamp is None else F.lit(timestamp)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(time_bucket(timestamp, HOUR) * to_micros(HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def zone_or_utc(column: str) -> Column:
    """The column's text if it is exactly an IANA region such as ``Europe/Berlin``, otherwise ``UTC``."""
    return F.expr(f"if({column} IN {_supported_time_zones()}, {column}, 'UTC')")


@cache
def _supported_time_zones() -> tuple[str, ...]:
    """Return the region ids in Spark's time zone database. Converting to an unknown region would fail the job."""
    zone_ids = (
        SparkSession.active()
        .sql("SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')")
        .first()[0]
    )
    return tuple(
        name
        for name in zone_ids.strip("[]").split(", ")
        if "/" in name and not name.startswith("SystemV/")
    )


def utc_offset_seconds(timestamp: Column | str, time_zone: Column) -> Column:
    """Return the time zone's UTC offset (local time minus UTC) in seconds at the given timestamp."""
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone)) - F.unix_seconds(
        timestamp
    )


def to_local_timestamp(timestamp: Column | str, time_zone: Column) -> Column:
    """Convert a timestamp to local time in the given time zone, as a ``timestamp_ntz``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp, time_zone))
    return F.timestamp_add("MICROSECOND", local_micros, F.expr(_EPOCH))
