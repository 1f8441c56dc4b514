"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def shift_time(time: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(interval)))


def ceil_time(time: Column | str, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of `interval` since the epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros + F.pmod(-epoch_micros, to_micros(interval)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (F.unix_micros(floor_time(time, DAY)) / to_micros(DAY)).cast("int")
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )
