"""UTC calendar arithmetic on epoch microseconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def bucket_index(ts: Column | str, seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the fixed-length time bucket containing ``ts``."""
    return floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window of the given length that contains ``ts``."""
    return F.timestamp_seconds(bucket_index(ts, seconds) * seconds)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(bucket_index(ts, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def local_day(ts: Column | str, zone: str | None) -> Column:
    """Return the date of ``ts`` in the given time zone, or in UTC if ``zone`` is None."""
    return utc_day(ts if zone is None else F.from_utc_timestamp(ts, zone))


def local_day_start(day: Column | str, zone: str) -> Column:
    """Return the timestamp at which a date starts in the given time zone."""
    return F.to_utc_timestamp(day_start(day), zone)


def previous_day(ts: Column | str) -> Column:
    """Return the UTC date before ``ts``, which is the batch date of a run started at ``ts``."""
    return F.date_sub(utc_day(ts), 1)


def batch_name(topic: Column | str, day: Column | str) -> Column:
    """Build the name of a topic's daily batch: the topic followed by the day's first and last second."""
    day_str = F.call_function("string", day)
    return F.format_string(
        "%s_%sT00-00-00_to_%sT23-59-59.parquet", topic, day_str, day_str
    )
