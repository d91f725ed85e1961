"""Landed CSV lines with odd quoting, conflicting redeliveries, and the spread of ranks over tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from turnout.operators import landing
from turnout.operators.ranking import bucketed_rank

ID = "0a0a0a0a-0000-4000-8000-{:012d}"


def test_long_and_empty_fields(spark):
    """The lines are made up for the test."""
    team = ID.format(1)
    lines = [
        (2, f'{team},"{"x" * 20_000}",SWE,2024-01-01 10:00:00', None),
        (3, f'{team},"{chr(34) * 2 * 5_000}",SWE,2024-01-01 10:00:00', None),
        (4, ',"a, b",SWE,2024-01-01 10:00:00', "team_id"),
        (5, f'{team},"open,SWE,2024-01-01 10:00:00', "group_activity"),
        (6, f'{team},"shut"x,SWE,2024-01-01 10:00:00', "*"),
    ]
    df = spark.createDataFrame([("landing/teams-1.csv", n, line) for n, line, _ in lines],
                               "file_name string, line_number long, line string")
    got = {r.line_number: r.column_name for r in landing.value_errors(df).collect()}
    assert got == {n: c for n, _, c in lines if c}


def test_every_landed_file_has_an_outcome(spark):
    rows = [("landing/teams-1.csv", 1, "team_id,group_activity,country_code,created_at"),
            ("landing/venues-1.csv", 1, "venue_id"), ("landing/venues-1.csv", 2, "7")]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    empty = {t: spark.createDataFrame([], "id string") for t in landing.TARGET_TABLES.values()}
    out = landing.file_outcomes(landing.checked_lines(lines, empty), lines).collect()
    assert {(r.entity, r.n_data_lines, r.n_invalid_lines, r.loaded) for r in out} == {
        ("teams", 0, 0, True), ("venues", 1, 1, False)}


def test_a_large_group_is_ranked_in_several_tasks(spark):
    df = spark.range(4000).select(F.lit("hot").alias("g"), "id", F.xxhash64("id").alias("h"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = bucketed_rank(df, ["g"], "h", "id", target=64)
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["rank"] for r in ranked.select("rank").collect()) == list(range(1, 4001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below = plan[plan.index("Window [row_number"):]
    assert "REPARTITION_BY_COL" in below.split("Join")[0]
