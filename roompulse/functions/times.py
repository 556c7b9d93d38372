"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

MICROS = 1_000_000

# Durations in seconds.
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def round_down(number: Column, step: Column | int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division."""
    return call_function("div", round_down(dividend, divisor), lit(divisor))


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period."""
    return timestamp_micros(round_down(unix_micros(ts), period_seconds * MICROS))


def epoch_period(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return floor_div(unix_micros(ts), period_seconds * MICROS)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_period(ts, DAY).cast("int"))


def epoch_day(day: date) -> int:
    """Convert a date to days since the epoch."""
    return (day - date(1970, 1, 1)).days


def midnight(days_since_epoch: int) -> Column:
    """Return the timestamp of midnight UTC at the start of the given epoch day."""
    return timestamp_seconds(lit(days_since_epoch * DAY))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS
