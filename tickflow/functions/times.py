"""Date and time arithmetic in UTC, independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    current_timestamp,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    ifnull,
    inline,
    least,
    lit,
    struct,
    timestamp_seconds,
    trunc,
    try_reflect,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

PERIODS = ("week", "month", "quarter", "year")


def slot(instant: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-long time bucket containing ``instant``, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / seconds)


def floor_timestamp(instant: Column | str, seconds: int) -> Column:
    """Round ``instant`` down to a multiple of ``seconds``."""
    return timestamp_seconds(slot(instant, seconds) * seconds)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(slot(instant, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def local_date(instant: Column | str, time_zone: Column | str) -> Column:
    """Return the local date of ``instant`` in ``time_zone``, given as a column or a time zone name."""
    return utc_date(from_utc_timestamp(instant, time_zone))


def is_time_zone(name: Column | str) -> Column:
    return try_reflect(
        lit("java.time.ZoneId"), lit("of"), ifnull(name, lit(""))
    ).isNotNull()


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def run_timestamp(now: datetime | None = None) -> Column:
    """Return ``now`` as the run timestamp, defaulting to the query start time."""
    if now is None:
        return current_timestamp()
    if now.tzinfo is None:
        raise ValueError("The clock needs a time zone.")
    return lit(now)


def is_weekday(day: Column | str) -> Column:
    return weekday(day) < 5


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` (exclusive) to ``end`` (inclusive)."""

    def cumulative_weekdays(day: Column | str) -> Column:
        # Day 4 of the epoch is a Monday.
        full_weeks = floor((unix_date(day) - 4) / 7)
        return full_weeks * 5 + least(weekday(day), lit(4))

    return (cumulative_weekdays(end) - cumulative_weekdays(start)).cast("int")


def explode_periods(day: Column | str, periods: Sequence[str] = PERIODS) -> Column:
    """Explode ``day`` into one (``period``, ``period_start``) row for each period containing it.

    Weeks start on Monday.
    """
    if isinstance(periods, str):
        periods = [periods]
    if not periods or set(periods) - set(PERIODS):
        raise ValueError(f"Periods must be some of {PERIODS}, not {periods}.")
    period_starts = [
        struct(lit(name).alias("period"), trunc(day, name).alias("period_start"))
        for name in periods
    ]
    return inline(array(*period_starts))
