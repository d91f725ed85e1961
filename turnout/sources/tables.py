"""Reading the source tables.

Each source table is one Parquet dataset named after the table under a root
folder. Reads are lazy: Catalyst prunes the columns and pushes filters into
the Parquet scan of whatever a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("teams", "memberships", "team_events", "event_rsvps")
FEED_TABLES = ("rsvp_changes", "export_lines", "erasure_requests")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream of its files, oldest first.

    A dataset folder streams its part files in commit order; a single file is
    streamed from its parent folder through a file-name filter, because the
    file source only watches folders. New files that land later are picked up
    by the next trigger.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    parent, _, base = path.rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(parent)
