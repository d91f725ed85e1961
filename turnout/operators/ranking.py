"""Exact ranks within groups that stay balanced when one group is huge.

A window ``row_number() OVER (PARTITION BY g ORDER BY h)`` sends a whole
group to one task, so a group holding a third of the table would run in one
task. Here each group is split into buckets by the leading bits of a
uniformly spread 64-bit hash, with more bits for larger groups so that a
bucket holds about ``target`` rows. The rank is the number of rows in lower
buckets (a running sum over at most ``size / target`` bucket counts) plus
the row number within the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TARGET = 1 << 20
MAX_BITS = 40


def hash64(*cols, seed: str | None = None) -> Column:
    """A 64-bit hash of ``cols`` (and an optional seed text)."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    if seed is not None:
        parts.append(F.lit(seed))
    return F.xxhash64(*parts)


def bucketed_rank(df: DataFrame, group_cols: list[str], hash_col: str, tie_col: str,
                  target: int = DEFAULT_TARGET) -> DataFrame:
    """Add ``rank`` (1-based, by ``hash_col`` then ``tie_col``) and ``group_size`` per group."""
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("group_size"))
    bits = F.least(F.lit(MAX_BITS), F.greatest(F.lit(0), F.ceil(F.log2(F.col("group_size") / F.lit(target)))))
    sizes = sizes.withColumn("bits", bits.cast("int"))
    rows = df.join(sizes, group_cols)
    bucket = F.when(F.col("bits") == 0, F.lit(0).cast("long")).otherwise(
        # Flip the sign bit so that bucket order follows the signed hash order.
        F.expr(f"shiftrightunsigned(`{hash_col}` ^ shiftleft(1L, 63), 64 - bits)"))
    # Partitioning by the group alone would satisfy the window below and keep a huge group in one task.
    rows = rows.withColumn("bucket", bucket).repartition(*group_cols, "bucket")
    counts = rows.groupBy(*group_cols, "bucket").agg(F.count(F.lit(1)).alias("n_bucket"))
    wb = Window.partitionBy(*group_cols).orderBy("bucket")
    offsets = counts.select(*group_cols, "bucket",
                            (F.sum("n_bucket").over(wb) - F.col("n_bucket")).alias("offset"))
    wr = Window.partitionBy(*group_cols, "bucket").orderBy(hash_col, tie_col)
    ranked = rows.withColumn("within", F.row_number().over(wr))
    out = ranked.join(offsets, [*group_cols, "bucket"])
    return out.withColumn("rank", (F.col("offset") + F.col("within")).cast("long")).drop(
        "bits", "bucket", "within", "offset")
