"""Calendar helpers: order dates, Monday weeks, week ranges and day gaps.

Report parameters are plain ``datetime.date`` values resolved on the Spark
driver, so every bound reaches the plan as a literal. Filters compare the raw
``date_local`` column against those literals, which lets Parquet skip row
groups (a ``trunc`` around the column would not be pushed down).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAYS_PER_WEEK = 7


def monday_of(day: dt.date) -> dt.date:
    """Monday of the ISO week holding ``day``."""
    return day - dt.timedelta(days=day.weekday())


def require_monday(day: dt.date) -> dt.date:
    """Return ``day`` when it is a Monday, otherwise raise ``ValueError``.

    Weekly reports compare whole weeks with the report date; a mid-week date
    would silently give an empty current week, so it is rejected instead.
    """
    if day.weekday() != 0:
        raise ValueError(f"report week must be a Monday, got {day.isoformat()} ({day:%A})")
    return day


def add_weeks(day: dt.date, weeks: int) -> dt.date:
    return day + dt.timedelta(days=DAYS_PER_WEEK * weeks)


def mondays(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Monday from the week of ``first`` through the week of ``last``."""
    start, stop = monday_of(first), monday_of(last)
    count = (stop - start).days // DAYS_PER_WEEK + 1
    return [add_weeks(start, i) for i in range(max(count, 0))]


def order_date(df: DataFrame, column: str = "date_local") -> Column:
    """The calendar date of an order column that may be a date, a timestamp or ISO text."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, T.DateType):
        return F.col(column)
    return F.to_date(F.col(column))


def week_start(day: Column) -> Column:
    """Monday of the week of a date column, as a date."""
    return F.trunc(day, "week")


def _bound(df: DataFrame, column: str, day: dt.date) -> Column:
    """A literal ``day`` at midnight typed like ``column`` so the comparison stays pushable."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, T.TimestampNTZType):
        return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    if isinstance(data_type, T.TimestampType):
        return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp")
    return F.lit(day)


def dated_between(df: DataFrame, first: dt.date, last: dt.date, column: str = "date_local") -> Column:
    """Rows whose date part lies in ``[first, last]``, both days whole.

    For timestamp columns this is ``first 00:00 <= c < (last + 1 day) 00:00``.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        c = F.col(column)
        return (c >= _bound(df, column, first)) & (c < _bound(df, column, last + dt.timedelta(days=1)))
    day = order_date(df, column)
    return (day >= F.lit(first)) & (day <= F.lit(last))


def dated_in_week(df: DataFrame, week: dt.date, column: str = "date_local") -> Column:
    return dated_between(df, week, week + dt.timedelta(days=DAYS_PER_WEEK - 1), column)


def weeks_between(column: str, first: dt.date, last: dt.date) -> Column:
    """Closed range on a Monday date column (a rollup's ``week_of``/``partition_date``)."""
    return (F.col(column) >= F.lit(first)) & (F.col(column) <= F.lit(last))


def days_between(earlier: Column, later: Column) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(later, earlier)


def microseconds(local: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as microseconds since 1970, whatever the session's time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, local.cast("timestamp_ntz"))


def local_to_instant(local: Column, utc_offset_minutes: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` of a city, as the UTC instant it denotes.

    Independent of the session time zone: the wall clock is turned into epoch
    microseconds and shifted by the city's offset.
    """
    return F.timestamp_micros(microseconds(local) - utc_offset_minutes.cast("long") * F.lit(60_000_000))


def instant(value: str) -> Column:
    """A UTC instant literal from ISO text such as ``2025-07-01 00:00:00``."""
    return F.lit(f"{value}+00:00").cast("timestamp")


def next_monday(moment: Column) -> Column:
    """The first Monday whose midnight UTC is not before an instant, whatever the session's time zone."""
    days_before = F.floor((F.unix_micros(moment) - 1) / F.lit(86_400_000_000))
    return F.date_from_unix_date((F.floor((days_before + 3) / 7) * 7 + 4).cast("int"))


def hours_between(earlier: Column, later: Column) -> Column:
    """Fractional hours between two instants."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
