"""Epoch-millisecond conversions and calendar parts, all in UTC.

Every part is derived from the epoch value with integer arithmetic and
``DATE`` functions, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400

# Day-of-week numbers (Sunday = 0 … Saturday = 6) that the time dimension
# flags as weekdays by default: Tuesday to Saturday.
DEFAULT_WEEKDAY_DAYS = (2, 3, 4, 5, 6)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts_ms) -> Column:
    """Whole seconds of an epoch-millisecond value, rounded down."""
    return F.floor(_col(ts_ms) / F.lit(MS_PER_SECOND)).cast("bigint")


def start_time(ts_ms) -> Column:
    """Epoch milliseconds to a UTC timestamp truncated to the whole second."""
    return F.timestamp_seconds(epoch_seconds(ts_ms))


def ms_timestamp(ts_ms) -> Column:
    """Epoch milliseconds to a UTC timestamp keeping the milliseconds."""
    return F.timestamp_millis(_col(ts_ms))


def utc_date(ts_ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ts_ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ts_ms) -> Column:
    """UTC hour of day, 0-23, of an epoch-millisecond value."""
    return F.floor(F.pmod(_col(ts_ms), F.lit(MS_PER_DAY)) / F.lit(3_600_000)).cast("int")


def timestamp_date(ts) -> Column:
    """UTC date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def timestamp_hour(ts) -> Column:
    """UTC hour of a timestamp column."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def sunday_zero_dow(date) -> Column:
    """Day of week numbered Sunday = 0 to Saturday = 6."""
    return F.dayofweek(_col(date)) - 1


def iso_dow(date) -> Column:
    """ISO day of week, Monday = 1 to Sunday = 7."""
    return F.pmod(F.dayofweek(_col(date)) + 5, F.lit(7)) + 1


def iso_week_monday(date) -> Column:
    """Monday of the ISO week that holds the date."""
    return F.date_sub(_col(date), (iso_dow(date) - 1).cast("int"))


def calendar_columns(ts, weekday_days=DEFAULT_WEEKDAY_DAYS) -> list[Column]:
    """The time dimension's parts of a whole-second UTC timestamp column.

    week is the ISO-8601 week number while year is the calendar year, so the
    last days of December can fall in week 1 of the same year.
    """
    d = timestamp_date(ts)
    return [
        timestamp_hour(ts).cast("smallint").alias("hour"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.weekofyear(d).cast("smallint").alias("week"),
        F.month(d).cast("smallint").alias("month"),
        F.year(d).cast("smallint").alias("year"),
        F.coalesce(sunday_zero_dow(d).isin(list(weekday_days)), F.lit(False)).alias("weekday"),
    ]
