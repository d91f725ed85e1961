"""Gold datasets and reports as jobs over a folder of source tables.

Each job takes a session and the folder holding the source tables and returns
a lazy DataFrame. Silver is derived on the fly (a narrow projection), so
Catalyst prunes every column the gold dataset does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import gold, reports
from turnout.operators.silver import silver_event_rsvps, silver_events, silver_memberships
from turnout.session import use_utc
from turnout.sources.tables import read_table

# Date the attendance reports are evaluated at when no date is given.
DEFAULT_AS_OF = dt.date(2026, 4, 1)


def silver_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    if name == "memberships":
        return silver_memberships(read_table(spark, root, "memberships"))
    if name == "events":
        return silver_events(read_table(spark, root, "team_events"))
    if name == "event_rsvps":
        return silver_event_rsvps(read_table(spark, root, "event_rsvps"))
    raise ValueError(name)


def membership_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.membership_stats(silver_table(spark, root, "memberships"))


def team_composition_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.team_composition_stats(silver_table(spark, root, "memberships"))


def event_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.event_stats(silver_table(spark, root, "events"))


def daily_rsvp_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_rsvp_stats(silver_table(spark, root, "event_rsvps"))


def weekly_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.weekly_activity_stats(silver_table(spark, root, "event_rsvps"),
                                      silver_table(spark, root, "memberships"))


def daily_active_teams(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_active_teams(event_stats(spark, root))


def daily_active_teams_distinct(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_active_teams_distinct(event_stats(spark, root))


def rsvp_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.rsvp_summary(daily_rsvp_stats(spark, root))


def attendance_rate_30d(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.attendance_rate(daily_rsvp_stats(spark, root), as_of)


def attendance_rate_fractional(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.attendance_rate_fractional(daily_rsvp_stats(spark, root), as_of)


def new_vs_returning_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_vs_returning_members(weekly_activity_stats(spark, root))


def new_vs_returning_adjacent_weeks(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_vs_returning_adjacent_weeks(weekly_activity_stats(spark, root))
