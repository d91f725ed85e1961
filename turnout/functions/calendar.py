"""The calendar dimension: one row per day with ISO week-year, month and ISO week.

The year is the ISO week-year while the month is the calendar month, so
2024-12-30 belongs to year 2025, month 12, week 1. Calendar columns are
derived from the date itself, so facts never need a join to a calendar table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Calendar bounds, both days included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 1, 1)

CALENDAR_COLUMNS = ("event_date", "event_week", "event_month", "event_year")


def iso_year(d) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.weekofyear(d).cast("int")


def calendar_columns(d) -> list[Column]:
    """``event_date, event_week, event_month, event_year`` from a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        d.alias("event_date"),
        iso_week(d).alias("event_week"),
        F.month(d).cast("int").alias("event_month"),
        iso_year(d).alias("event_year"),
    ]


def in_calendar(d, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return d.between(F.lit(start), F.lit(end))


def iso_week_monday(year, week) -> Column:
    """Monday of ISO week ``week`` of ISO week-year ``year``."""
    year = F.col(year) if isinstance(year, str) else year
    week = F.col(week) if isinstance(week, str) else week
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    # dayofweek: 1 = Sunday ... 7 = Saturday; ISO: 1 = Monday ... 7 = Sunday.
    iso_dow = F.pmod(F.dayofweek(jan4) + F.lit(5), F.lit(7)) + F.lit(1)
    week1_monday = F.date_sub(jan4, (iso_dow - F.lit(1)).cast("int"))
    return F.date_add(week1_monday, ((week - F.lit(1)) * F.lit(7)).cast("int"))


def week_monday(d) -> Column:
    """Monday of the ISO week that contains date ``d``."""
    d = F.col(d) if isinstance(d, str) else d
    iso_dow = F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)) + F.lit(1)
    return F.date_sub(d, (iso_dow - F.lit(1)).cast("int"))


def calendar_dates(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar table: ``event_date, event_year, event_month, event_week``.

    A few thousand rows generated on the executors from a range of day
    offsets; small enough to broadcast wherever a join needs it.
    """
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(n_days, numPartitions=1).select(
        d.alias("event_date"),
        iso_year(d).alias("event_year"),
        F.month(d).cast("int").alias("event_month"),
        iso_week(d).alias("event_week"),
    )
