"""Date arithmetic in UTC, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfolio.defaults import AS_OF

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_WEEK = 7 * _SECONDS_PER_DAY


def _epoch_seconds(dt: datetime) -> int:
    return int((dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)).timestamp())


def _epoch_day(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / _SECONDS_PER_DAY).cast("int")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive datetime as UTC."""
    return epoch_to_timestamp(F.lit(_epoch_seconds(dt)))


def utc_date(at: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(_epoch_day(at))


def utc_year(at: Column) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(at))


def month_start(at: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(utc_date(at), "month")


def week_start(at: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(utc_date(at), "week")


def month_index(date: Column) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def age_in_weeks(at: Column, as_of: datetime = AS_OF) -> Column:
    """Round the calendar days from `at` to `as_of` to the nearest week; negative if in future."""
    days = _epoch_seconds(as_of) // _SECONDS_PER_DAY - _epoch_day(at)
    return F.floor((days + 3) / 7).cast("int")


def elapsed_weeks(at: Column, as_of: datetime = AS_OF) -> Column:
    """Count full seven-day periods from `at` to `as_of`; 0 if `at` is later, null if it is null."""
    seconds = _epoch_seconds(as_of) - F.unix_seconds(at)
    return (
        F.when(seconds < 0, 0)
        .otherwise(F.floor(seconds / _SECONDS_PER_WEEK))
        .cast("int")
    )
