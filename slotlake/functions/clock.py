"""Chain time constants and time bucketing that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SLOT_SECONDS = 12
SLOT_MILLIS = SLOT_SECONDS * 1000
SLOTS_PER_EPOCH = 32
EPOCH_SECONDS = SLOT_SECONDS * SLOTS_PER_EPOCH

HOUR = 3600
DAY = 24 * HOUR


def floor_to(value: Column | str, width: int) -> Column:
    """Round down to a multiple of ``width``; for example, -1 becomes ``-width``."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(width))


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(floor_to(unix_seconds(timestamp), HOUR))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def seconds_before(timestamp: Column | str, seconds: int) -> Column:
    """Subtract seconds from a timestamp. Unlike day intervals, this is unaffected by DST."""
    return timestamp_micros(unix_micros(timestamp) - seconds * 1_000_000)
