"""Timestamp, time bucket and local calendar helpers. All expressions are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_LOCAL_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, where arithmetic is unaffected by DST. Naive datetimes are rejected as ambiguous."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} needs a time zone")
    return dt.astimezone(UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return lit(to_utc(dt))


def time_bucket_index(ts: Column | str, step: int) -> Column:
    """Return the number of complete ``step``-second buckets between the epoch and ``ts``."""
    return floor(unix_seconds(ts) / step)


def floor_time(ts: Column | str, step: int) -> Column:
    """Round ``ts`` down to the start of its ``step``-second UTC bucket."""
    return timestamp_seconds(time_bucket_index(ts, step) * step)


def minute_bitmask(ts: Column | str) -> Column:
    """Encode the minute of the UTC hour as a single bit, so ``bit_or`` can aggregate an hour's minutes."""
    minute = pmod(time_bucket_index(ts, SECONDS_PER_MINUTE), 60).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), minute)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add whole seconds of elapsed time to ``ts``, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("bigint") * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(ts, SECONDS_PER_DAY).cast("int"))


def local_day(ts: Column | str, zone: str) -> Column:
    """Return the local date in ``zone``."""
    return utc_date(from_utc_timestamp(ts, zone))


def local_hour(ts: Column | str, zone: str) -> Column:
    """Return the local hour (0 to 23) in ``zone``."""
    return pmod(
        time_bucket_index(from_utc_timestamp(ts, zone), SECONDS_PER_HOUR), 24
    ).cast("int")


def day_start(day: Column | str, zone: str) -> Column:
    """Return the timestamp at which a date starts in ``zone``."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY), zone
    )


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5


def utc_offset(ts: Column | str, zone: str) -> Column:
    """Return the UTC offset of ``zone`` at ``ts`` in seconds, positive when ahead of UTC."""
    return unix_seconds(from_utc_timestamp(ts, zone)) - unix_seconds(ts)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, truncating any fraction. Returns null outside the years 1 to 9999."""
    whole_seconds = seconds.try_cast("bigint")
    return when(
        whole_seconds.between(-62_135_596_800, 253_402_300_799),
        timestamp_seconds(whole_seconds),
    )


def parse_local_timestamp(text: Column, zone: str) -> Column:
    """Read ``2024-03-16T06:44:08`` on the clocks of ``zone``; null for any other form.

    A skipped or repeated time takes the offset in force before the clocks changed.
    """
    text_with_zone = concat(text, lit(f" {zone}"))
    return when(
        text.rlike(rf"\A{_LOCAL_DATETIME_PATTERN}\z"),
        text_with_zone.try_cast("timestamp_ltz"),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a string like ``2024-03-16T05:44:08Z``. Returns null for other formats."""
    return when(
        text.rlike(rf"\A{_LOCAL_DATETIME_PATTERN}Z\z"), text.try_cast("timestamp_ltz")
    )


def format_local_timestamp(ts: Column | str, zone: str) -> Column:
    """``2024-03-16 06:44:08`` on the clocks of ``zone``, without an offset, for spreadsheets."""
    seconds = unix_seconds(from_utc_timestamp(ts, zone))
    wall_clock = expr("timestamp_ntz'1970-01-01 00:00:00'") + seconds.cast(
        "interval second"
    )
    return wall_clock.cast("string")


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format as ISO 8601 in UTC, like ``2024-03-16T05:44:08Z``."""
    return concat(
        replace(format_local_timestamp(ts, "UTC"), lit(" "), lit("T")), lit("Z")
    )
