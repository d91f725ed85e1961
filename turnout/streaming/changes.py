"""Streams over the decoded RSVP change feed.

All streams rest on one aggregate: the first delivery of each change (lsn) so far. Its state is kept by Spark's state store,
spread over the shuffle partitions, and survives lost executors through the checkpoint. Each micro-batch hands on the
lsns that it touched. :class:`DeliveryLog` stores what is new about them, under the batch's number, so a batch that is
replayed after a restart writes the same again. Sinks derive their tables from that.

Changes arrive hours to days after commit and every one of them must count, so no watermark drops state, and it grows with
the feed. Use the RocksDB provider (``spark.sql.streaming.stateStore.providerClass``) to keep it on local disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnout.operators import changes as feed
from turnout.operators.changes import CHANGE_COLUMNS, RSVP_COLUMNS
from turnout.sources.tables import is_folder

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Parts of the table that a stream keeps current. A micro-batch rewrites the parts that hold its keys.
TABLE_BUCKETS = 32


def first_deliveries(changes: DataFrame) -> DataFrame:
    """Per lsn the delivery received first so far, and the number of deliveries (run in update mode)."""
    others = [c for c in CHANGE_COLUMNS if c not in ("lsn", "received_at")]
    return changes.groupBy("lsn").agg(F.min(F.struct("received_at", *others)).alias("c"), F.count(F.lit(1)).alias("deliveries")).select(
        "lsn", *[f"c.{c}" for c in CHANGE_COLUMNS if c != "lsn"], "deliveries")


def _numbered(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def _read_numbered(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batches under ``folder`` with their ``batch_id``; none if nothing has arrived yet."""
    schema = T.StructType([f for f in schema if f.name != "batch_id"] + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(folder) if is_folder(spark, folder) else spark.createDataFrame([], schema)


class DeliveryLog:
    """First deliveries as the micro-batches found them; a later entry of an lsn replaces the earlier ones."""

    def __init__(self, spark: SparkSession, folder: str, changes: T.StructType):
        self.spark, self.folder = spark, folder
        self.schema = T.StructType([changes[c] for c in CHANGE_COLUMNS])

    def current(self, before: int | None = None) -> DataFrame:
        """One row per lsn, as of all batches or those before number ``before``."""
        rows = _read_numbered(self.spark, self.folder, self.schema)
        return self._latest(rows if before is None else rows.where(F.col("batch_id") < before))

    def _latest(self, rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*CHANGE_COLUMNS[1:]), "batch_id").alias("c")
        return rows.groupBy("lsn").agg(row).select("lsn", *[f"c.{c}" for c in CHANGE_COLUMNS[1:]])

    def take(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """``(now, replaced)``: the batch's new first deliveries, and earlier entries that turned out not to be the first.

        Only lsns delivered more than once can have an entry, so few rows are looked up.
        """
        touched = _numbered(f"{self.folder}_touched", batch_id)  # stored, since several steps read it
        batch.write.mode("overwrite").parquet(touched)
        batch = self.spark.read.schema(batch.schema).parquet(touched)
        repeated = batch.where("deliveries > 1").select("lsn")
        known = _read_numbered(self.spark, self.folder, self.schema).where(F.col("batch_id") < batch_id)
        known = self._latest(known.join(repeated, "lsn", "left_semi"))
        same = known.select("lsn", F.struct(*CHANGE_COLUMNS[1:]).alias("known"))
        batch.join(same, "lsn", "left").where(
            F.col("known").isNull() | ~F.col("known").eqNullSafe(F.struct(*CHANGE_COLUMNS[1:]))).select(
            *CHANGE_COLUMNS).write.mode("overwrite").parquet(_numbered(self.folder, batch_id))
        now = self.spark.read.schema(self.schema).parquet(_numbered(self.folder, batch_id))
        return now, known.join(now.select("lsn"), "lsn", "left_semi")


class HourlyCounts:
    """Changes per commit hour and operation, as signed counts of each micro-batch."""

    def __init__(self, log: DeliveryLog, folder: str):
        self.log, self.folder = log, folder

    def take(self, batch: DataFrame, batch_id: int) -> None:
        now, replaced = self.log.take(batch, batch_id)
        signed = now.withColumn("n", F.lit(1)).unionByName(replaced.withColumn("n", F.lit(-1)))
        signed.groupBy(F.window("commit_ts", "1 hour").start.alias("window_start"), "op").agg(
            F.sum("n").alias("n_changes")).write.mode("overwrite").parquet(_numbered(self.folder, batch_id))

    def read(self) -> DataFrame:
        """The counts as of the last batch."""
        schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("op", T.StringType()),
                               T.StructField("n_changes", T.LongType())])
        return _read_numbered(self.log.spark, self.folder, schema).groupBy("window_start", "op").agg(
            F.sum("n_changes").alias("n_changes")).where("n_changes <> 0")


class CurrentRsvps:
    """The RSVP table, readable after each micro-batch.

    Rows are spread over buckets by key. A batch reads the buckets of its keys, folds its changes in and writes only these
    buckets, under its own number; the newest files of each bucket are the table. Deleted keys stay as rows with their
    lsn, so that late changes don't bring them back.
    """

    def __init__(self, log: DeliveryLog, folder: str, snapshot: DataFrame, buckets: int = TABLE_BUCKETS):
        self.log, self.spark, self.folder, self.buckets = log, log.spark, folder, buckets
        self.snapshot = snapshot.select(*RSVP_COLUMNS, F.lit(-1).cast("long").alias("lsn"), F.lit("snapshot").alias("op"))
        self.schema = T.StructType([*self.snapshot.schema, T.StructField("bucket", T.IntegerType())])
        if not is_folder(self.spark, _numbered(folder, -1)):
            self._write(self.snapshot, -1)

    def _bucket(self):
        return F.pmod(F.xxhash64("event_rsvp_id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select("*", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            _numbered(self.folder, batch_id))

    def _rows(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        files = _read_numbered(self.spark, self.folder, self.schema)
        files = files if before is None else files.where(F.col("batch_id") < before)
        files = files if buckets is None else files.where(F.col("bucket").isin(buckets))
        newest: dict[int, list[int]] = {}
        for bucket, batch_id in files.groupBy("bucket").agg(F.max("batch_id")).collect():  # one row per bucket
            newest.setdefault(batch_id, []).append(bucket)
        wanted = F.lit(False)
        for batch_id, found in newest.items():
            wanted = wanted | ((F.col("batch_id") == batch_id) & F.col("bucket").isin(found))
        return files.where(wanted).select(*RSVP_COLUMNS, "lsn", "op")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        now, replaced = self.log.take(batch, batch_id)
        latest = feed.latest_change_per_key(now)
        # A change that was first seen in a later delivery may have changed the wrong row: such keys start anew.
        wrong = replaced.select("event_rsvp_id").distinct()
        anew = not wrong.isEmpty()
        if anew:
            known = self.log.current(before=batch_id + 1).join(wrong, "event_rsvp_id", "left_semi")
            latest = latest.join(wrong, "event_rsvp_id", "left_anti").unionByName(feed.latest_change_per_key(known))
        touched = [r[0] for r in latest.select("event_rsvp_id").union(wrong).select(self._bucket()).distinct().collect()]
        if not touched:
            return
        old = self._rows(before=batch_id, buckets=touched)
        if anew:
            old = old.join(wrong, "event_rsvp_id", "left_anti").unionByName(
                self.snapshot.join(wrong, "event_rsvp_id", "left_semi").select(*old.columns))
        self._write(feed.latest_change_per_key(old.unionByName(latest.select(*old.columns))), batch_id)

    def read(self) -> DataFrame:
        """The table as of the last batch."""
        return self._rows().where("op <> 'delete'").select(*RSVP_COLUMNS)


def run_to_end(changes: DataFrame, take: Callable[[DataFrame, int], object], checkpoint: str) -> None:
    """Hand the first deliveries of everything available to ``take``, batch by batch, and wait for it."""
    query = first_deliveries(changes).writeStream.outputMode("update").foreachBatch(take).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
