"""Parallel reads from an operational SQL database over JDBC.

A source table is read in key ranges, one task per range, so the extract
scales with the cluster instead of running as one long query. Integer keys
use Spark's bounded column partitioning; UUID text keys are split by their
leading hex digits, which are uniformly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def uuid_range_predicates(column: str, n_ranges: int = 16) -> list[str]:
    """WHERE clauses that split a UUID column, or one with lower-case UUID texts, into ``n_ranges`` ranges.

    The bare column is compared with whole UUIDs, so the database can use the column's index. ``n_ranges`` must be 16
    or 256 (one or two leading hex digits). NULL keys fall in no range; required keys are never NULL.
    """
    if n_ranges not in (16, 256):
        raise ValueError("n_ranges must be 16 or 256")
    digits = 1 if n_ranges == 16 else 2
    bounds = [f"{i:0{digits}x}".ljust(8, "0") + "-0000-0000-0000-000000000000" for i in range(n_ranges)]
    return [f"{column} < '{bounds[1]}'",
            *[f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in zip(bounds[1:], bounds[2:], strict=False)],
            f"{column} >= '{bounds[-1]}'"]


def read_jdbc_by_uuid_ranges(spark: SparkSession, url: str, table: str, key: str,
                             properties: dict | None = None, n_ranges: int = 16) -> DataFrame:
    """Read ``table`` with one task per UUID key range."""
    return spark.read.jdbc(url, table, predicates=uuid_range_predicates(key, n_ranges),
                           properties=properties or {})


def read_jdbc_by_integer_ranges(spark: SparkSession, url: str, table: str, key: str, lower: int,
                                upper: int, n_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` with ``n_partitions`` tasks over integer key ranges."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=n_partitions, properties=properties or {})
