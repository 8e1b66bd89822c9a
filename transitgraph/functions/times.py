"""Arithmetic on wall-clock timestamps, independent of time zones and daylight saving time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values; negative if ``end`` is before ``start``."""
    return (end - start).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes between two ``timestamp_ntz`` values, truncated toward zero."""
    return (seconds_between(start, end) / 60).cast("long")


def second_of_day(day: Column, time: Column) -> Column:
    """Return the seconds since the start of ``day``, without wrapping at midnight."""
    return seconds_between(day.cast("timestamp_ntz"), time)


def minute_of_day(day: Column, time: Column) -> Column:
    """Return the minutes since the start of ``day``, without wrapping at 1440."""
    return minutes_between(day.cast("timestamp_ntz"), time)


def epoch_second(time: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01, counting 86,400 per day."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def epoch_minute(time: Column) -> Column:
    """Return wall-clock minutes since 1970-01-01, counting 1440 per day."""
    return F.floor(epoch_second(time) / 60)


def day_type(day: Column) -> Column:
    """Return ``weekend`` for Saturdays and Sundays, otherwise ``weekday``."""
    return F.when(F.weekday(day) >= 5, "weekend").otherwise("weekday")
