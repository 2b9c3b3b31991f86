"""Time arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
MICROS_PER_DAY = 86_400_000_000


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """A TIMESTAMP_NTZ literal for a report's reference time."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def fractional_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` as a DOUBLE, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / MICROS_PER_DAY


def fractional_seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1_000_000


def rounded_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` rounded half away from zero, as BIGINT.

    Whole microseconds are compared, so a time just short of half a day never rounds up.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    days = _whole_days(F.abs(micros) + MICROS_PER_DAY // 2)
    return F.when(micros < 0, -days).otherwise(days)


def floor_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, as BIGINT."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return _whole_days(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def _whole_days(micros: Column) -> Column:
    """Full days in a number of microseconds, cut toward zero."""
    return ((micros - micros % MICROS_PER_DAY).cast("decimal(38,0)") / F.lit(MICROS_PER_DAY).cast("decimal(38,0)")).cast("bigint")
