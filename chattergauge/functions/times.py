"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UTC_INSTANT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` between the epoch and `time`."""
    return floor(unix_seconds(time) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the given period."""
    return timestamp_seconds(period_index.cast("bigint") * period_seconds)


def utc_hour(time: Column | str) -> Column:
    return period_start(period_number(time, HOUR), HOUR)


def utc_day(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def midnight_before(day: Column | str, num_days: Column) -> Column:
    """Return midnight UTC on the date `num_days` before `day`."""
    return period_start(unix_date(day).cast("bigint") - num_days, DAY)


def add_seconds(time: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, truncated to an integer."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1000))


def parse_utc_instant(text: Column) -> Column:
    """A real time written like 2025-03-01T09:30:00Z; null for anything else."""
    return when(text.rlike(UTC_INSTANT_PATTERN), text.try_cast("timestamp"))
