"""RSVPs and their version history stored by month, so that purges and changes rewrite few months.

A month is rewritten by dynamic partition overwrite, which writes new files first and then puts them in place of the old.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.time import utc_month_start
from turnout.operators import changes, history
from turnout.operators.key_marks import without_keys
from turnout.plans.incremental_jobs import PartitionedMart
from turnout.plans.privacy_jobs import DEFAULT_RETENTION_AS_OF, DEFAULT_RETENTION_DAYS
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import read_table

MONTH = "month"
VERSION_CHANGES = "version_changes"
#: Month of rows without a time, which counts as long past.
UNDATED = dt.date(1900, 1, 1)


def month_of(time: str) -> Column:
    return F.coalesce(utc_month_start(time), F.lit(UNDATED))


def store_by_month(spark: SparkSession, location: str, rows: DataFrame, time: str) -> PartitionedMart:
    """``rows`` as a new table with a partition per UTC month of ``time``."""
    rows = rows.withColumn(MONTH, month_of(time))
    table = PartitionedMart(spark, location, rows.schema, (MONTH,))
    table.overwrite_partitions(rows)
    return table


def _months(rows: DataFrame) -> set[dt.date]:
    return {r[0] for r in rows.select(MONTH).distinct().collect()}


def purge_months(table: PartitionedMart, time: str, as_of: dt.datetime, days: int) -> None:
    """Drop rows whose ``time`` is more than ``days`` before ``as_of``.

    Months that have expired as a whole are emptied without being read. Only the month of the cut-off is rewritten, and only
    if it holds expired rows; all later files stay as they are. Running it again changes nothing.
    """
    cutoff = (as_of - dt.timedelta(days=days)).astimezone(dt.timezone.utc)
    edge = cutoff.date().replace(day=1)
    for month in _months(table.read().where(F.col(MONTH) < F.lit(edge))):
        table.clear_partition({MONTH: month})
    last = table.read().where(F.col(MONTH) == F.lit(edge))
    if last.where(F.col(time) < F.lit(cutoff)).isEmpty():
        return
    kept = last.where(F.col(time) >= F.lit(cutoff))
    if kept.isEmpty():
        table.clear_partition({MONTH: edge})
    else:
        table.overwrite_partitions(kept)


def retention_by_partition(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_RETENTION_AS_OF,
                           days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Store the RSVP table by month, purge what is past the retention period, and return the rest."""
    use_utc(spark)
    rsvps = read_table(spark, root, "event_rsvps")
    table = store_by_month(spark, f"{new_run_dir(spark, 'monthly-retention')}/event_rsvps", rsvps, "responded_at")
    purge_months(table, "responded_at", as_of, days)
    return table.read().select(rsvps.columns)


def refresh_history(table: PartitionedMart, store: TableStore, before: DataFrame, after: DataFrame, keys: DataFrame) -> None:
    """Bring a stored version history from the RSVP rows ``before`` to those ``after`` a change of ``keys``.

    Versions are stored by the month in which they began. Months without a version that opens, closes or goes stay untouched.
    """
    changed = history.version_changes(table.read().drop(MONTH), before, after, keys)
    store.write(VERSION_CHANGES, changed.withColumn(MONTH, month_of("valid_from")))
    changed = store.read(VERSION_CHANGES)
    touched = sorted(_months(changed))
    gone = changed.where("NOT is_new").select("event_rsvp_id")
    rest = without_keys(table.read().where(F.col(MONTH).isin(touched)), gone, "event_rsvp_id")
    # Rows that stay are read month by month already, so only the new ones are brought together.
    rows = rest.unionByName(changed.where("is_new").drop("is_new").hint("rebalance", MONTH))
    emptied = set(touched) - _months(rows)
    table.overwrite_partitions(rows, rebalance=False)
    for month in emptied:
        table.clear_partition({MONTH: month})
    store.remove_superseded(VERSION_CHANGES)


def rsvp_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the version history of the RSVP snapshot, apply the change feed to it, and return it."""
    use_utc(spark)
    snapshot, feed = read_table(spark, root, "event_rsvps"), read_table(spark, root, "rsvp_changes")
    run = new_run_dir(spark, "history-refresh")
    store = TableStore(spark, f"{run}/work")
    store.write("event_rsvps", changes.apply_changes(snapshot, feed))
    versions = history.rsvp_history_scd2(snapshot)
    table = store_by_month(spark, f"{run}/rsvp_history", versions, "valid_from")
    refresh_history(table, store, snapshot, store.read("event_rsvps"), feed.select("event_rsvp_id").distinct())
    return table.read().select(versions.columns)
