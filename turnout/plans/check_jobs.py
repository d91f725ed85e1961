"""Data-quality and history jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import history, quality
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import SOURCE_TABLES, read_table, read_tables


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_tables(spark, root, SOURCE_TABLES)


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_report(_tables(spark, root))


def teams_without_admin(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.teams_without_admin(t["teams"], t["memberships"])


def late_rsvps(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.late_rsvps(t["event_rsvps"], t["team_events"])


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_tables(spark, root))


def reversed_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.reversed_events(_tables(spark, root)["team_events"])


def calendar_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_coverage_report(_tables(spark, root))


def rsvp_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Build the RSVP history and store it; the stored table is returned."""
    use_utc(spark)
    store = TableStore(spark, new_run_dir(spark, "history"))
    store.write("rsvp_history", history.rsvp_history_scd2(read_table(spark, root, "event_rsvps")))
    return store.read("rsvp_history")


def historical_signup_rate(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history.historical_signup_rate(history.rsvp_history_scd2(read_table(spark, root, "event_rsvps")))


def current_rsvp_status(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history.current_rsvp_status(read_table(spark, root, "event_rsvps"))


def rsvp_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history.rsvp_status_transitions(read_table(spark, root, "event_rsvps"))
