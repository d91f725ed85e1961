"""Versioned table storage on any Hadoop-compatible file system.

Parquet has no transactions, so a rewrite goes to a new version folder and is
made current by creating one small commit file. Creating a file that must not
exist is atomic on HDFS, object stores with conditional writes, and local
disks, so readers see either the old or the new version, never half of one.
A stopped run leaves only an uncommitted folder behind, which no reader sees.

Layout under the store root::

    <root>/<table>/v-<stamp>-<id>/        one folder per written version
    <root>/<table>/_commits/<seq>-<v>     commit markers; the highest seq is current
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


class TableStore:
    """Tables stored as committed versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _list(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> list[tuple[int, str]]:
        out = []
        for marker in self._list(f"{self.table_dir(name)}/{COMMITS}"):
            seq, _, version = marker.partition("-")
            if seq.isdigit() and version:
                out.append((int(seq), version))
        return sorted(out)

    def current_version(self, name: str) -> str | None:
        commits = self._commits(name)
        return commits[-1][1] if commits else None

    def current_path(self, name: str) -> str | None:
        v = self.current_version(name)
        return f"{self.table_dir(name)}/{v}" if v else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, schema=None) -> DataFrame:
        """The current version of ``name``; pass ``schema`` to keep partition column types."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              prepare=None, options: dict[str, str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and make it current.

        ``prepare`` may rearrange the DataFrame's layout before the write
        (for example a range repartition and sort). Returns the version path.
        """
        path = self.start_version(name)
        out = prepare(df) if prepare else df
        writer = out.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._commit(name, path.rpartition("/")[2])
        return path

    def start_version(self, name: str) -> str:
        """A new folder for a version of ``name``, which no reader sees before it is committed."""
        path = f"{self.table_dir(name)}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        self._made.add(path)
        return path

    def publish(self, name: str, path: str, replaces: str | None) -> None:
        """Make a started version current. It must follow from the one at ``replaces``, so no other run's work is lost."""
        if self.current_path(name) != replaces:
            raise RuntimeError(f"{name} has changed since {replaces} was read; run again")
        self._commit(name, path.rpartition("/")[2])

    def append(self, name: str, df: DataFrame) -> str:
        """Add ``df``'s rows to the current version of ``name`` as new files.

        Spark's file commit protocol makes the new files visible only when the
        write job commits, so readers never see a partial append.
        """
        path = self.current_path(name)
        if path is None:
            return self.write(name, df)
        df.write.mode("append").parquet(path)
        return path

    def _commit(self, name: str, version: str) -> None:
        for _ in range(100):
            commits = self._commits(name)
            seq = commits[-1][0] + 1 if commits else 1
            marker, fs = self._fs(f"{self.table_dir(name)}/{COMMITS}/{seq:012d}-{version}")
            try:
                fs.create(marker, False).close()
                return
            except Exception:  # another writer took this sequence number
                time.sleep(0.05)
        raise RuntimeError(f"could not commit {name}")

    def superseded(self, name: str) -> list[str]:
        """Version folders of ``name`` that are not current."""
        cur = self.current_version(name)
        return [f"{self.table_dir(name)}/{v}" for v in self._list(self.table_dir(name))
                if v.startswith("v-") and v != cur]

    def remove_superseded(self, name: str) -> tuple[list[str], list[str]]:
        """Delete superseded versions this store wrote in this run.

        Returns (removed, kept): versions written earlier, by other runs, are
        listed in ``kept`` for the operator to retire, never deleted here.
        """
        removed, kept = [], []
        for path in self.superseded(name):
            if path in self._made:
                p, fs = self._fs(path)
                fs.delete(p, True)
                self._made.discard(path)
                removed.append(path)
            else:
                kept.append(path)
        return removed, kept
