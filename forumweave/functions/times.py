"""Arithmetic on timestamps without a time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` use the session time zone and are off by an
hour around daylight saving transitions. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOUR = timedelta(hours=1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(value: str | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a value such as ``2024-01-01 00:00:00``."""
    return expr(f"TIMESTAMP_NTZ '{datetime.fromisoformat(str(value))}'")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(_interval_sql(duration))


def whole_periods(start: str, end: str, period: timedelta) -> Column:
    """Count the complete periods from ``start`` to ``end``; negative if ``end`` is earlier."""
    return expr(_periods_sql(start, end, period))


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return expr(_hours_sql(start, end))


def non_negative_hours_between(start: str, end: str) -> Column:
    """Return ``hours_between`` with negative durations clamped to zero."""
    return expr(f"if({end} < {start}, 0, {_hours_sql(start, end)})")


def day_of(timestamp: str) -> Column:
    return expr(f"CAST({timestamp} AS date)")


def month_of(timestamp: str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return expr(f"trunc(CAST({timestamp} AS date), 'month')")


def month_number(date: str) -> Column:
    """Return a month index that increases by one for each calendar month."""
    return expr(f"year({date}) * 12 + month({date})")


def _interval_sql(duration: timedelta) -> str:
    return f"CAST(INTERVAL {duration // _MICROSECOND} MICROSECONDS AS INTERVAL DAY TO SECOND)"


def _periods_sql(start: str, end: str, period: timedelta) -> str:
    return f"(({end} - {start}) DIV {_interval_sql(period)})"


def _hours_sql(start: str, end: str) -> str:
    return f"{_periods_sql(start, end, _MICROSECOND)} / {HOUR // _MICROSECOND}"
