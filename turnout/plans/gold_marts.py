"""The five gold datasets as stored marts that a daily batch fills.

Each batch replaces one day, and for weekly activity the ISO week around it, whatever ran before. Head counts of a day are
those of the day before plus the day's joins, so a daily batch doesn't read older memberships. This relies on membership
ids being unique; call with ``carry=False`` after memberships changed in the past.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.calendar import calendar_columns
from turnout.operators import gold
from turnout.operators.silver import silver_event_rsvps, silver_events, silver_memberships
from turnout.plans.incremental_jobs import PartitionedMart, day_bounds, write_mart_day, write_mart_week
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import SOURCE_TABLES, read_tables

DEFAULT_BATCH_DAY = dt.date(2025, 6, 14)
DAY_PARTITION = ("event_date",)
WEEK_PARTITION = ("event_year", "event_week")
HEADCOUNTS = {"membership_stats": gold.membership_stats, "team_composition_stats": gold.team_composition_stats}


def open_marts(spark: SparkSession, location: str, database: str, tables: dict[str, DataFrame]) -> dict[str, PartitionedMart]:
    """The marts under ``location``, readable in SQL as ``<database>.<dataset>``.

    A persistent catalog keeps these names. In a session without one, this call brings them back. ``tables`` are the source
    tables, of which only the column types are used.
    """
    members, events, answers = (build(tables[t]) for build, t in (
        (silver_memberships, "memberships"), (silver_events, "team_events"), (silver_event_rsvps, "event_rsvps")))
    datasets = {name: build(members) for name, build in HEADCOUNTS.items()} | {
        "event_stats": gold.event_stats(events), "daily_rsvp_stats": gold.daily_rsvp_stats(answers),
        "weekly_activity_stats": gold.weekly_activity_stats(answers, members)}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return {name: PartitionedMart(spark, f"{location}/{name}", df.schema, WEEK_PARTITION if name == "weekly_activity_stats"
                                  else DAY_PARTITION, f"{database}.{name}") for name, df in datasets.items()}


def headcounts_on(mart: PartitionedMart, build, memberships: DataFrame, day: dt.date, carry: bool) -> DataFrame:
    """A head-count dataset's rows of ``day``, from the stored day before where there is one."""
    start, end = day_bounds(day)
    joined = memberships.where(F.col("joined_at") < F.lit(end))
    before = mart.read_partition({"event_date": day - dt.timedelta(days=1)})
    if not carry or before.isEmpty():
        return build(silver_memberships(joined), day, day)
    new = build(silver_memberships(joined.where(F.col("joined_at") >= F.lit(start))), day, day)
    counts = before.unionByName(new.select(before.columns)).groupBy("team_id").agg(*[F.sum(c).alias(c) for c in gold.HEADCOUNT_COLUMNS])
    return counts.withColumn("day", F.lit(day)).select(*calendar_columns("day"), "team_id", *gold.HEADCOUNT_COLUMNS)


def write_gold_day(marts: dict[str, PartitionedMart], tables: dict[str, DataFrame], day: dt.date, carry: bool = True) -> None:
    """Replace ``day`` in all five marts, and its ISO week in weekly activity; a day without rows becomes empty.

    After a run that failed, run its day again before the next one, which builds on it.
    """
    start, end = day_bounds(day)
    for name, build in HEADCOUNTS.items():
        marts[name].replace_partition({"event_date": day}, headcounts_on(marts[name], build, tables["memberships"], day, carry))
    events = tables["team_events"].where((F.col("event_start") < F.lit(end)) & (F.col("event_end") >= F.lit(start)))
    marts["event_stats"].replace_partition({"event_date": day}, gold.event_stats(silver_events(events), day, day))
    write_mart_day(marts["daily_rsvp_stats"], tables["event_rsvps"], day)
    year, week, _ = day.isocalendar()
    write_mart_week(marts["weekly_activity_stats"], tables["event_rsvps"], tables["memberships"], year, week)


def stored_totals(marts: dict[str, PartitionedMart], day: dt.date) -> DataFrame:
    """``dataset, measure, total``: rows and summed counts that each mart holds for ``day`` or its week."""
    year, week, _ = day.isocalendar()

    def totals(name: str, mart: PartitionedMart) -> DataFrame:
        rows = mart.read()
        rows = rows.where((F.col("event_year") == year) & (F.col("event_week") == week) if mart.partition_cols == WEEK_PARTITION
                          else F.col("event_date") == F.lit(day))
        sums = {"n_rows": F.count(F.lit(1))} | {c: F.coalesce(F.sum(c), F.lit(0)) for c in rows.columns if c.startswith("n_")}
        return rows.agg(*[total.cast("long").alias(c) for c, total in sums.items()]).select(F.lit(name).alias("dataset"), "*").unpivot(
            "dataset", list(sums), "measure", "total")

    return reduce(DataFrame.unionByName, [totals(name, mart) for name, mart in marts.items()])


def daily_gold_batch(spark: SparkSession, root: str, day: dt.date = DEFAULT_BATCH_DAY) -> DataFrame:
    """Store one day of the gold datasets in new marts and report what they hold for it."""
    use_utc(spark)
    tables = read_tables(spark, root, SOURCE_TABLES)
    location = new_run_dir(spark, "gold-marts")
    marts = open_marts(spark, location, location.rpartition("/")[2].replace("-", "_"), tables)
    write_gold_day(marts, tables, day)
    return stored_totals(marts, day)


_TOTALS = (
    ("membership_stats", gold.MEMBERSHIP_STATS_SQL, gold.HEADCOUNT_COLUMNS),
    ("team_composition_stats", gold.TEAM_COMPOSITION_STATS_SQL, gold.HEADCOUNT_COLUMNS),
    ("event_stats", gold.EVENT_STATS_SQL, ()),
    ("daily_rsvp_stats", gold.DAILY_RSVP_STATS_SQL, gold.COUNT_COLUMNS),
    ("weekly_activity_stats", gold.WEEKLY_ACTIVITY_STATS_SQL, gold.COUNT_COLUMNS),
)
# Every total as a statement of its own over the whole dataset.
GOLD_DAY_TOTALS_SQL_TEMPLATE = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, '{measure}' AS measure, COALESCE({total}, 0) AS total FROM ({sql}) s WHERE "
    + ("event_year = isoyear(DATE '{day}') AND event_week = week(DATE '{day}')" if name == "weekly_activity_stats"
       else "event_date = DATE '{day}'")
    for name, sql, columns in _TOTALS for measure, total in (("n_rows", "COUNT(*)"), *((c, f"SUM({c})") for c in columns)))
