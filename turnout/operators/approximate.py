"""Approximate and sampled views of the RSVP table.

Distinct counts use mergeable HyperLogLog sketches (Spark's DataSketches HLL
functions), quantiles use
``percentile_approx``, the monthly top events use exact grouped counts with a
two-stage top-k, and the stratified sample ranks rows per event by a seeded
hash with the skew-safe rank helper, so one hot event never lands in a single
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.calendar import iso_week, iso_year
from turnout.functions.time import MICROS_PER_HOUR, utc_date, utc_month_start
from turnout.operators.gold import STATUS_ACCEPTED
from turnout.operators.ranking import bucketed_rank, hash64

# log2 of the DataSketches HLL bucket count (relative error about 1.04 / 2^(k/2)).
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
TOP_EVENTS = 20
TOP_BUCKETS = 64


def approx_weekly_active_members(event_rsvps: DataFrame) -> DataFrame:
    """Estimated distinct answering members per ISO week of the UTC response date.

    DataSketches HLL keeps an exact list of hashed ids while a group is small
    and switches to registers only when it grows, so small weeks stay exact.
    """
    day = utc_date("responded_at")
    return event_rsvps.groupBy(iso_year(day).alias("event_year"), iso_week(day).alias("event_week")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", HLL_LG_K)).cast("long").alias("n_members"))


def member_sketches(facts: DataFrame, group_cols: list[str]) -> DataFrame:
    """One mergeable HLL sketch of member ids per group (binary column ``sketch``)."""
    return facts.groupBy(*group_cols).agg(F.hll_sketch_agg("member_id", HLL_LG_K).alias("sketch"))


def merge_sketches(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Coarser sketches: union the stored sketches per ``group_cols``, no rescan of facts."""
    return sketches.groupBy(*group_cols).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def sketch_estimates(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    return sketches.select(*group_cols, F.hll_sketch_estimate("sketch").cast("long").alias("n_members"))


def response_lead_time_quantiles(event_rsvps: DataFrame, team_events: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of answer lead time in hours, per response month."""
    starts = team_events.select("event_id", "event_start")
    lead = (F.unix_micros("event_start") - F.unix_micros("responded_at")) / F.lit(float(MICROS_PER_HOUR))
    rows = event_rsvps.join(starts, "event_id").select(
        utc_month_start("responded_at").alias("response_month"), lead.alias("lead_hours"))
    q = F.percentile_approx("lead_hours", list(QUANTILES), QUANTILE_ACCURACY)
    return rows.groupBy("response_month").agg(F.count(F.lit(1)).alias("n_rsvps"), q.alias("q")).select(
        "response_month", "n_rsvps",
        *[F.col("q")[i].cast("double").alias(name) for i, name in
          enumerate(("p50_hours", "p90_hours", "p99_hours"))])


def top_events_by_acceptance(event_rsvps: DataFrame, k: int = TOP_EVENTS, buckets: int = TOP_BUCKETS) -> DataFrame:
    """Up to ``k`` most accepted events per UTC response month, exact counts.

    Counts combine map-side per (month, event). The top-k runs in two steps:
    first within (month, hash bucket of the event), then over the at most
    ``k * buckets`` survivors of each month, so no task ranks a whole month.
    """
    counts = (event_rsvps.where(F.col("rsvp_status") == STATUS_ACCEPTED)
              .groupBy(utc_month_start("responded_at").alias("response_month"), "event_id")
              .agg(F.count(F.lit(1)).alias("n_accepted")))
    bucket = F.pmod(hash64("event_id"), F.lit(buckets))
    w1 = Window.partitionBy("response_month", "b").orderBy(F.desc("n_accepted"), "event_id")
    first = counts.withColumn("b", bucket).withColumn("r", F.row_number().over(w1)).where(F.col("r") <= k)
    w2 = Window.partitionBy("response_month").orderBy(F.desc("n_accepted"), "event_id")
    return first.withColumn("r", F.row_number().over(w2)).where(F.col("r") <= k).select(
        "response_month", "event_id", F.col("n_accepted").cast("long"))


def sample_by_event(event_rsvps: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows of each event with the smallest seeded hashes of their RSVP id.

    Each event keeps ``max(1, round(fraction * rows))`` rows. The order is a
    64-bit hash of (event_rsvp_id, seed), so the same inputs select the same
    rows, and the rank is exact but split into hash buckets, so the hot
    event is ranked by many tasks.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    hashed = event_rsvps.withColumn("_h", hash64("event_rsvp_id", seed=str(seed)))
    ranked = bucketed_rank(hashed, ["event_id"], "_h", "event_rsvp_id")
    keep = F.greatest(F.lit(1), F.round(F.col("group_size") * F.lit(fraction))).cast("long")
    return ranked.where(F.col("rank") <= keep).select(*event_rsvps.columns)


APPROX_WEEKLY_EXACT_SQL = """
SELECT CAST(isoyear(CAST(timezone('UTC', responded_at) AS DATE)) AS INTEGER) AS event_year,
       CAST(week(CAST(timezone('UTC', responded_at) AS DATE)) AS INTEGER) AS event_week,
       COUNT(DISTINCT member_id) AS n_members
FROM event_rsvps GROUP BY 1, 2
"""
