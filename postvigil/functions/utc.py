"""UTC calendar fields, derived from epoch time so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
MICROS = 1_000_000


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the seconds since the Unix epoch, including the fractional part."""
    return F.unix_micros(timestamp) / MICROS


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (HOUR * MICROS)


def day(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour(timestamp: Column | str = "timestamp") -> Column:
    """Return the hour of the day (0-23)."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def week(timestamp: Column | str = "timestamp") -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(day(timestamp), "week")


def month(timestamp: Column | str = "timestamp") -> Column:
    """Return the first day of the month."""
    return F.trunc(day(timestamp), "month")


def month_label(timestamp: Column | str = "timestamp") -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring(day(timestamp).cast("string"), 1, 7)
