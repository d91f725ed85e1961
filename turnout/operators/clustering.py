"""Laying a table out so that lookups by either of two keys read few of its files.

Sorting by one key helps that key alone. Here the rows are cut into slabs by the first key, and each slab into files by the
second. With n files, one value of either key then lies in about the square root of n of them. The second key runs up in
one slab and down in the next, so a file that reaches from one slab into the next still covers a narrow range.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least number of slabs, and of files in each.
LEAST_SLABS = 9


def cluster_by_two_keys(df: DataFrame, first: str, second: str, row_id: str, n_rows: int, rows_per_file: int) -> DataFrame:
    """``df`` in partitions of about equal size, one for each file to write; small tables have one row in each.

    All three columns take part in the cuts, so a value that very many rows share is spread over several files.
    """
    slabs = max(LEAST_SLABS, math.ceil(math.sqrt(n_rows / rows_per_file)))
    cut = df.repartitionByRange(slabs, first, second, row_id).withColumn("_slab", F.spark_partition_id())
    up = F.when(F.col("_slab") % 2 == 0, F.col(second))
    down = F.when(F.col("_slab") % 2 == 1, F.col(second))
    files = max(1, min(n_rows, slabs * slabs))
    return cut.repartitionByRange(files, "_slab", up, down.desc(), row_id).sortWithinPartitions(second, first).drop("_slab")


def files_read(stored: DataFrame, column: str) -> DataFrame:
    """``column_name, n_values, n_files, mean_files_read``: how many files hold a range that a lookup of one value meets.

    Each file's range (one row per file) goes to all tasks; they count, for each distinct value, the ranges around it.
    """
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(column), F.max(column)).collect()
    known = [r for r in ranges if r[1] is not None]
    starts, ends = sorted(r[1] for r in known), sorted(r[2] for r in known)

    @F.pandas_udf("long")
    def containing(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bisect_right(starts, v) - bisect_left(ends, v)).astype("int64")

    values = stored.select(column).where(F.col(column).isNotNull()).distinct()
    return values.agg(F.count(F.lit(1)).alias("n_values"), F.avg(containing(column)).alias("mean_files_read")).select(
        F.lit(column).alias("column_name"), "n_values", F.lit(len(ranges)).cast("long").alias("n_files"), "mean_files_read")
