"""Time arithmetic on epoch microseconds, which keeps results independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity, without losing precision on 64-bit integers."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of length `period_micros` between the epoch and `timestamp`."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period of length `period_micros`."""
    return F.timestamp_micros(period_index(timestamp, period_micros) * period_micros)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, MICROS_PER_DAY).cast("int"))


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal that Spark can use for predicate pushdown."""
    return F.timestamp_micros(F.lit(micros))


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_timestamp = (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )
    return (aware_timestamp - _EPOCH) // timedelta(microseconds=1)


def max_timestamp_micros(df: DataFrame, column: str) -> int | None:
    """Return the maximum of a timestamp column in epoch microseconds, or None if `df` is empty."""
    return df.agg(F.unix_micros(F.max(column))).first()[0]
