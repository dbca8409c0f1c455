"""Epoch-aligned time arithmetic as plain column expressions.

Windows, days, hours and minutes are computed from microseconds since the
epoch, so they are UTC by construction, independent of the session time
zone, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_US = 60 * MICROS_PER_SECOND
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_micros(seconds: int | float) -> int:
    return int(round(seconds * MICROS_PER_SECOND))


def floor_micros(us: Column, size_us: int) -> Column:
    """``us`` rounded down to a multiple of ``size_us``, in whole numbers: a
    division would go through doubles and lose microseconds of far dates."""
    return us - F.pmod(us, F.lit(size_us).cast("long"))


def window_start(ts: str | Column, size_us: int) -> Column:
    """Start of the epoch-aligned, half-open window of ``size_us`` holding ``ts``."""
    return F.timestamp_micros(floor_micros(F.unix_micros(_col(ts)), size_us))


def window_end(ts: str | Column, size_us: int) -> Column:
    """End of the tumbling window holding ``ts``: the label of insights rows."""
    return F.timestamp_micros(floor_micros(F.unix_micros(_col(ts)), size_us) + F.lit(size_us))


def ceil_to(ts: str | Column, size_us: int) -> Column:
    """``ts`` rounded up to a multiple of ``size_us`` (unchanged when aligned)."""
    return F.timestamp_micros(-floor_micros(-F.unix_micros(_col(ts)), size_us))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of ``ts``."""
    days = floor_micros(F.unix_micros(_col(ts)), DAY_US) / F.lit(DAY_US)
    return F.date_from_unix_date(F.round(days).cast("int"))


def _part(ts: str | Column, whole_us: int, part_us: int) -> Column:
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(whole_us).cast("long")) / F.lit(part_us)).cast("int")


def hour_of_day(ts: str | Column) -> Column:
    return _part(ts, DAY_US, HOUR_US)


def minute_of_hour(ts: str | Column) -> Column:
    return _part(ts, HOUR_US, MINUTE_US)


def lag_seconds(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fractions."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def shift(ts: str | Column, delta_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(delta_us))
