"""Writing daily head counts as Parquet files.

A head count holds from one change of a team to the next, so a few spans stand for thousands of daily rows. Building and
encoding these rows one by one takes most of the time of a refresh. Here each task expands its spans as whole Arrow columns
and writes them at once; Spark distributes the spans.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.calendar import CALENDAR_COLUMNS, calendar_dates
from turnout.operators.gold import HEADCOUNT_COLUMNS, each_day

#: Daily rows that a task holds at a time, and that share a row group.
GROUP_ROWS = 1 << 20


def _openable(path: str) -> bool:
    try:
        fs.FileSystem.from_uri(path)
    except (pa.ArrowException, OSError, ValueError):
        return False
    return True


def write_head_counts(spans: DataFrame, path: str) -> int:
    """Write the daily rows of ``spans`` into the new folder ``path`` and return their number.

    A task writes under a hidden name and then moves the file into place, so a task that is run again leaves no row twice.
    Spark writes the rows itself if there are none, or if ``pyarrow`` can't open the storage. What the tasks run is defined
    in here, so that executors need no copy of this package.
    """
    spark = spans.sparkSession
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toUri().toString()
    calendar = calendar_dates(spark).orderBy("event_date").toArrow().combine_chunks().to_batches()[0]
    first_day = calendar["event_date"][0].cast(pa.int32()).as_py()

    def daily_rows(spans: pa.RecordBatch) -> pa.Table:
        first, last = (np.asarray(spans[c].cast(pa.int32()), dtype=np.int64) for c in ("day", "last_day"))
        length = last - first + 1
        before = np.cumsum(length) - length
        place = np.arange(length.sum()) + np.repeat(first - first_day - before, length)
        team = spans["team_id"].dictionary_encode().take(pa.array(np.repeat(np.arange(len(length)), length)))
        return pa.table({c: calendar[c].take(pa.array(place)) for c in CALENDAR_COLUMNS} | {"team_id": team} | {
            c: np.repeat(np.asarray(spans[c]), length) for c in HEADCOUNT_COLUMNS})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        store.create_dir(root)
        hidden, name = f"{root}/_{uuid.uuid4().hex}", f"{root}/part-{TaskContext.get().partitionId():05d}.parquet"
        writer, count = None, 0
        for batch in batches:
            days = np.asarray(batch["last_day"].cast(pa.int32())) - np.asarray(batch["day"].cast(pa.int32())) + 1
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(days, dtype=np.int64) // GROUP_ROWS)) + 1), len(days)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                rows = daily_rows(batch.slice(a, b - a))
                if rows.num_rows:
                    writer = writer or pq.ParquetWriter(hidden, rows.schema, filesystem=store)
                    writer.write_table(rows, row_group_size=rows.num_rows)
                    count += rows.num_rows
        if writer:
            writer.close()
            store.move(hidden, name)
        yield pa.RecordBatch.from_pydict({"n_rows": pa.array([count], pa.int64())})

    count = spans.mapInArrow(run, "n_rows long").agg(F.sum("n_rows")).first()[0] if _openable(uri) else None
    if not count:
        each_day(spans).write.mode("append").parquet(path)
        count = spark.read.parquet(path).count()
    return count
