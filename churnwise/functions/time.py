"""Elapsed-time arithmetic on exact instants.

Calendar functions such as ``datediff`` count date boundaries; the features count
whole elapsed periods, floored, so they work on microsecond differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800
MILLIS_PER_DAY = 86_400_000


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_periods(start: Column, end: Column, seconds: int) -> Column:
    """floor((end - start) / period) on exact elapsed time, as a long."""
    return F.floor(elapsed_micros(start, end) / F.lit(seconds * MICROS_PER_SECOND))


def whole_days(start: Column, end: Column) -> Column:
    return whole_periods(start, end, SECONDS_PER_DAY)


def epoch_ms_to_timestamp(col: Column) -> Column:
    """UTC instant from epoch milliseconds; null stays null."""
    return F.timestamp_millis(col)


def month_label(ts: Column) -> Column:
    """'YYYY-MM' of an instant in the session time zone (jobs pin it to UTC)."""
    return F.date_format(ts, "yyyy-MM")


def as_timestamp(value) -> Column:
    """A literal instant from a Python datetime, an ISO string, a Column or None."""
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")
