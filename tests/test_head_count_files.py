"""Daily head counts written by tasks: the same rows as Spark's own, from a refresh and from the daily run."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
from comparing import rows_of
from turnout.operators import gold, landing
from turnout.plans.head_count_files import write_head_counts


def test_written_days_equal_the_computed_ones(spark, tmp_path):
    """Made-up memberships: a team that is NULL, a repeated row, a member without a role, joins on one day and at the end."""
    rows = [("m1", "a", "admin", dt.datetime(2019, 5, 1)), ("m2", "a", None, dt.datetime(2024, 2, 29, 23, 59)),
            ("m2", "a", None, dt.datetime(2024, 2, 29, 23, 59)), ("m3", None, "member", dt.datetime(2029, 12, 30)),
            ("m4", "b", "member", dt.datetime(2030, 1, 1)), ("m5", "b", "member", dt.datetime(2031, 1, 1))]
    memberships = spark.createDataFrame(rows, "member_id string, team_id string, role_title string, joined_at timestamp_ntz")
    for stats in (gold.membership_stats, gold.team_composition_stats):
        want = stats(memberships)
        path = f"{tmp_path}/{stats.__name__}"
        assert write_head_counts(stats(memberships, as_spans=True), path) == want.count() == 3654 + 3 + 1
        stored = spark.read.parquet(path)
        assert stored.dtypes == want.dtypes and rows_of(stored) == rows_of(want)
        files = list((tmp_path / stats.__name__).glob("part-*.parquet"))
        assert files and all("parquet-cpp" in pq.read_metadata(f).created_by for f in files)  # encoded as whole columns


def test_days_look_their_weeks_up_in_the_calendar(spark):
    """Made-up memberships: a NULL team, a NULL id, a repeated row and joins before, in and after a calendar of 400 days."""
    start, end = dt.date(2019, 12, 20), dt.date(2021, 1, 22)
    rows = [("m1", None, "admin", dt.datetime(2018, 5, 1)), ("m2", "a", None, dt.datetime(2020, 12, 31, 23, 59)),
            ("m2", "a", None, dt.datetime(2020, 12, 31, 23, 59)), (None, "a", "member", dt.datetime(2020, 1, 1)),
            ("m3", "a", "member", dt.datetime(2021, 1, 22)), ("m4", "b", "member", dt.datetime(2021, 1, 23))]
    memberships = spark.createDataFrame(rows, "member_id string, team_id string, role_title string, joined_at timestamp_ntz")
    for stats, repeats in ((gold.membership_stats, 1), (gold.team_composition_stats, 2)):
        found = stats(memberships, start, end)
        want = Counter()
        for day in (start + dt.timedelta(days=i) for i in range((end - start).days + 1)):
            calendar = (day, day.isocalendar().week, day.month, day.isocalendar().year)
            want[(*calendar, None, 1, 1, 0)] += 1
            if day >= dt.date(2020, 12, 31):
                want[(*calendar, "a", repeats + (day == end), 0, int(day == end))] += 1
        assert rows_of(found) == want
        above_days = found._jdf.queryExecution().optimizedPlan().toString().partition("Generate")[0]
        assert "Join Inner" in above_days and "weekofyear" not in above_days


def test_no_memberships_give_an_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "member_id string, team_id string, role_title string, joined_at timestamp_ntz")
    assert write_head_counts(gold.membership_stats(none, as_spans=True), f"{tmp_path}/none") == 0
    assert spark.read.parquet(f"{tmp_path}/none").columns == gold.membership_stats(none).columns


def test_only_table_keys_that_may_have_landed_are_shuffled(spark):
    """Made-up ids: one of 100,000 stored answers has landed again."""
    kinds = {t: spark.range(0).select(gold.F.col("id").cast("string").alias("key")) for t in landing.TARGET_TABLES.values()}
    kinds["event_rsvps"] = spark.range(100_000).select(gold.F.col("id").cast("string").alias("key"))
    keys = spark.createDataFrame([("event_rsvps", "7"), ("event_rsvps", "new"), ("teams", "8")], "entity string, record_key string")
    known = landing.known_keys(keys, kinds)
    assert [tuple(r) for r in known.collect()] == [("event_rsvps", "7", True)]
    assert "getbit" in known._jdf.queryExecution().optimizedPlan().toString()
