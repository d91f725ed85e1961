"""Change-feed jobs: batch apply, change counts, late arrivals and the streams.

Stream jobs read ``rsvp_changes`` as a file stream, keep their checkpoint and
outputs in a fresh folder under the session's checkpoint root, run until
everything available is consumed, and return the stored result. Rerunning a
stream with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import changes
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import read_table, read_table_stream
from turnout.streaming import changes as stream


def _feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "event_rsvps"), read_table(spark, root, "rsvp_changes")


def apply_feed(store: TableStore, snapshot: DataFrame, feed: DataFrame, name: str = "event_rsvps") -> DataFrame:
    """Write the snapshot after ``feed`` as a new committed version of ``name``.

    The result depends only on the feed's content, so applying the same feed
    again gives the same snapshot.
    """
    store.write(name, changes.apply_changes(snapshot, feed))
    return store.read(name)


def rsvp_change_apply(spark: SparkSession, root: str) -> DataFrame:
    snapshot, feed = _feed(spark, root)
    return apply_feed(TableStore(spark, new_run_dir(spark, "rsvp-apply")), snapshot, feed)


def rsvp_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Store and return all versions of each RSVP row. The same feed always gives the same history."""
    snapshot, feed = _feed(spark, root)
    store = TableStore(spark, new_run_dir(spark, "rsvp-history"))
    store.write("rsvp_history", changes.change_history(snapshot, feed))
    return store.read("rsvp_history")


def row_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of inserted, updated, deleted and unchanged keys, recorded with the run."""
    snapshot, feed = _feed(spark, root)
    store = TableStore(spark, new_run_dir(spark, "rsvp-apply"))
    after = apply_feed(store, snapshot, feed)
    counts = changes.row_change_counts(snapshot, after)
    store.write("row_change_counts", counts.withColumn("recorded_at", F.current_timestamp()))
    return store.read("row_change_counts").drop("recorded_at")


def late_change_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return changes.late_change_arrivals(_feed(spark, root)[1])


def _stream(spark: SparkSession, root: str, job: str, max_files_per_trigger: int | None,
            run_dir: str | None) -> tuple[DataFrame, stream.DeliveryLog, str]:
    use_utc(spark)
    run = run_dir or new_run_dir(spark, job)
    feed = read_table_stream(spark, root, "rsvp_changes", max_files_per_trigger)
    return feed, stream.DeliveryLog(spark, f"{run}/first_deliveries", feed.schema), run


def hourly_change_counts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Changes per commit hour and operation; a change counts once, in the hour that its first delivery names."""
    feed, log, run = _stream(spark, root, "hourly-change-counts", max_files_per_trigger, run_dir)
    counts = stream.HourlyCounts(log, f"{run}/hourly_change_counts")
    stream.run_to_end(feed, counts.take, f"{run}/checkpoint")
    return counts.read()


def change_feed_bronze_dedup(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """The change feed in bronze, each change once as it was delivered first."""
    feed, log, run = _stream(spark, root, "change-feed-bronze", max_files_per_trigger, run_dir)
    stream.run_to_end(feed, log.take, f"{run}/checkpoint")
    return log.current()


def rsvp_change_stream_apply(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """Keep the RSVP table current from the change stream. It can be read after each micro-batch, also by other sessions."""
    feed, log, run = _stream(spark, root, "rsvp-change-stream", max_files_per_trigger, run_dir)
    table = stream.CurrentRsvps(log, f"{run}/event_rsvps", read_table(spark, root, "event_rsvps"))
    stream.run_to_end(feed, table.take, f"{run}/checkpoint")
    return table.read()
