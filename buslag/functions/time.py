"""Time arithmetic on zone-less wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` (negative when ``end`` is earlier).

    Computed on the wall clock in microseconds, so no session time zone or daylight
    saving change enters the difference.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def wall_clock_hour(ts: Column) -> Column:
    """A zone-less timestamp truncated to its hour, on the wall clock."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def add_seconds(ts: Column, seconds: Column) -> Column:
    """A zone-less timestamp moved by a number of seconds, to the microsecond."""
    return ts + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
