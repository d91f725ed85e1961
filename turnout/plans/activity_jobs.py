"""Activity reports and the denormalised fact tables as jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import activity, history, reminders
from turnout.plans import gold_jobs
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import read_table

# Dates the as-of reports are evaluated at when none is given.
DEFAULT_INACTIVE_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_SIZE_AS_OF = dt.date(2026, 3, 31)
DEFAULT_REMINDER_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_REMINDER_DAYS = 7

FACT_PARTITIONS = ["country_code", "response_month"]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by ``cols`` for a partitioned write.

    A rebalance lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so one busy country-month neither
    lands in a single task nor leaves thousands of tiny files.
    """
    return df.hint("rebalance", *cols)


def write_denormalised_facts(spark: SparkSession, root: str, store: TableStore) -> dict[str, str]:
    """Write RSVPs, memberships and events enriched with their team's country, partitioned."""
    teams = _read(spark, root, "teams")
    events = _read(spark, root, "team_events")
    outputs = {
        "rsvp_facts": (activity.denormalised_rsvp_facts(_read(spark, root, "event_rsvps"), events, teams),
                       FACT_PARTITIONS),
        "membership_facts": (activity.denormalised_memberships(_read(spark, root, "memberships"), teams),
                             ["country_code", "join_month"]),
        "event_facts": (activity.denormalised_events(events, teams), ["country_code", "start_month"]),
    }
    paths = {}
    for name, (df, parts) in outputs.items():
        paths[name] = store.write(name, df, partition_by=parts, prepare=lambda d, p=parts: rebalanced(d, *p))
    return paths


def denormalised_rsvp_facts(spark: SparkSession, root: str) -> DataFrame:
    """RSVPs with country and response month, written partitioned by both and read back."""
    store = TableStore(spark, new_run_dir(spark, "facts"))
    write_denormalised_facts(spark, root, store)
    schema = activity.denormalised_rsvp_facts(
        _read(spark, root, "event_rsvps"), _read(spark, root, "team_events"), _read(spark, root, "teams")).schema
    return store.read("rsvp_facts", schema=schema)


def country_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    facts = activity.denormalised_rsvp_facts(_read(spark, root, "event_rsvps"), _read(spark, root, "team_events"),
                                             _read(spark, root, "teams"))
    return activity.country_monthly_activity(facts)


def team_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.team_daily_activity(
        gold_jobs.silver_table(spark, root, "memberships"), gold_jobs.event_stats(spark, root),
        gold_jobs.silver_table(spark, root, "event_rsvps"), _read(spark, root, "team_events"))


def event_attendance_funnel(spark: SparkSession, root: str) -> DataFrame:
    current = history.current_rsvp_status(_read(spark, root, "event_rsvps"))
    return activity.event_attendance_funnel(_read(spark, root, "team_events"), current)


def member_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.member_cohort_retention(_read(spark, root, "memberships"), _read(spark, root, "event_rsvps"))


def member_acceptance_streaks(spark: SparkSession, root: str) -> DataFrame:
    return activity.member_acceptance_streaks(gold_jobs.weekly_activity_stats(spark, root))


def team_first_event_latency(spark: SparkSession, root: str) -> DataFrame:
    return activity.team_first_event_latency(_read(spark, root, "teams"), _read(spark, root, "team_events"))


def overlapping_team_events(spark: SparkSession, root: str) -> DataFrame:
    return activity.overlapping_team_events(_read(spark, root, "team_events"))


def inactive_teams(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_INACTIVE_AS_OF) -> DataFrame:
    return activity.inactive_teams(_read(spark, root, "teams"), _read(spark, root, "team_events"), as_of)


def admin_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.admin_coverage_by_month(gold_jobs.silver_table(spark, root, "memberships"))


def team_size_distribution(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_SIZE_AS_OF) -> DataFrame:
    return activity.team_size_distribution(gold_jobs.silver_table(spark, root, "memberships"), as_of)


def unanswered_invitations(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_REMINDER_AS_OF,
                           days: int = DEFAULT_REMINDER_DAYS) -> DataFrame:
    return reminders.unanswered_invitations(*[_read(spark, root, t) for t in ("team_events", "memberships", "event_rsvps")],
                                            as_of, days)


def activity_catalog(spark: SparkSession, root: str) -> DataFrame:
    return activity.activity_catalog(_read(spark, root, "teams"))
