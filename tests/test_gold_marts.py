"""The daily batch of gold marts: any order of days, repeated days, emptied days, and later sessions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, rows_of
from turnout.plans import gold_jobs, gold_marts
from turnout.session import new_run_dir
from turnout.sources.tables import SOURCE_TABLES, read_tables

DAYS = [dt.date(2025, 6, 14), dt.date(2025, 6, 16), dt.date(2025, 6, 15), dt.date(2025, 6, 15)]


def test_report_matches_the_whole_datasets(spark, root, duck):
    for day in (gold_marts.DEFAULT_BATCH_DAY, dt.date(2020, 1, 1), dt.date(2030, 1, 1)):
        assert_same(gold_marts.daily_gold_batch(spark, root, day), duck, gold_marts.GOLD_DAY_TOTALS_SQL_TEMPLATE.format(day=day))


def test_days_in_any_order_equal_the_datasets(spark, root):
    tables = read_tables(spark, root, SOURCE_TABLES)
    location = new_run_dir(spark, "test-marts")
    marts = gold_marts.open_marts(spark, location, "gold_any_order", tables)
    for day in DAYS:
        gold_marts.write_gold_day(marts, tables, day)
    spark.sql("DROP DATABASE gold_any_order CASCADE")  # as a session without a persistent catalog starts
    gold_marts.open_marts(spark, location, "gold_any_order", tables)
    later = spark.newSession()
    later.conf.set("spark.sql.session.timeZone", "UTC")
    for name in marts:
        whole = getattr(gold_jobs, name)(spark, root)
        want = whole.where("event_year = 2025 AND event_week IN (24, 25)" if name == "weekly_activity_stats"
                           else F.col("event_date").isin(DAYS))
        got = rows_of(later.table(f"gold_any_order.{name}").select(whole.columns))
        assert got and got == rows_of(want), name
    with pytest.raises(ValueError, match="is the name of a table"):
        gold_marts.open_marts(spark, new_run_dir(spark, "elsewhere"), "gold_any_order", tables)


def test_head_counts_build_on_the_day_before(spark, root):
    tables = read_tables(spark, root, SOURCE_TABLES)
    marts = gold_marts.open_marts(spark, new_run_dir(spark, "test-carry"), "gold_carry", tables)
    day, next_day = DAYS[0], DAYS[2]
    gold_marts.write_gold_day(marts, tables, day)
    recent = tables | {"memberships": tables["memberships"].where(F.col("joined_at") >= F.lit(dt.datetime(2025, 6, 15)))}
    gold_marts.write_gold_day(marts, recent, next_day)  # older joins aren't there to be read
    want = rows_of(gold_jobs.membership_stats(spark, root).where(F.col("event_date") == next_day).select("team_id", "n_total_members"))
    counts = marts["membership_stats"].read().where(F.col("event_date") == next_day).select("team_id", "n_total_members")
    assert rows_of(counts) == want
    empty = {name: t.limit(0) for name, t in tables.items()}
    gold_marts.write_gold_day(marts, empty, next_day, carry=False)
    assert {r.total for r in gold_marts.stored_totals(marts, next_day).collect()} == {0}
