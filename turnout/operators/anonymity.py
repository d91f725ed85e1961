"""Attendance figures for release, in which every member hides in a group of at least k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.time import utc_date
from turnout.operators.gold import STATUS_ACCEPTED

TRAITS = ("country_code", "role_title")
MEASURES = ("n_members", "n_answers", "n_accepted")


def member_cells(memberships: DataFrame, teams: DataFrame, event_rsvps: DataFrame) -> DataFrame:
    """Members and their answers by country, role and join date.

    Answers are counted per member before the join, so a member with very many of them is one row there.
    """
    answers = event_rsvps.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_answers"), F.count_if(F.col("rsvp_status") == STATUS_ACCEPTED).alias("n_accepted"))
    countries = teams.select(F.col("team_id").alias("group_id"), F.upper(F.trim("country_code")).alias("country_code"))
    members = memberships.select(F.col("membership_id").alias("member_id"), "group_id", "role_title",
                                 utc_date("joined_at").alias("joined"))
    return members.join(countries, "group_id", "left").join(answers, "member_id", "left").groupBy(*TRAITS, "joined").agg(
        F.count(F.lit(1)).alias("n_members"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in MEASURES[1:]])


def release_in_groups(cells: DataFrame, k: int) -> DataFrame:
    """Merge cells into groups of at least ``k`` members, with join dates as fine as that allows.

    Dates are tried by day, month and year, then left out. Each pass takes what the finer ones could not release; cells that
    stay below ``k`` to the end are withheld. A country and role has one cell per join date at most, so it fits into one
    task, and all passes share one shuffle.
    """
    day, no_date = F.col("joined"), F.lit(None).cast("date")
    month, year = F.trunc("joined", "month"), F.trunc("joined", "year")
    periods = ((day, day), (month, F.last_day("joined")), (year, F.date_sub(F.add_months(year, 12), 1)), (no_date, no_date))
    cells = cells.repartition(*TRAITS).withColumn("period", F.lit(None).cast("struct<joined_from:date,joined_to:date>"))
    for first, last in periods:
        open_members = F.sum(F.when(F.col("period").isNull(), F.col("n_members"))).over(Window.partitionBy(*TRAITS, first))
        found = F.when(open_members >= k, F.struct(first.alias("joined_from"), last.alias("joined_to")))
        cells = cells.withColumn("period", F.coalesce("period", found))
    return cells.where("period IS NOT NULL").groupBy(*TRAITS, "period.joined_from", "period.joined_to").agg(
        *[F.sum(c).alias(c) for c in MEASURES])


def anonymised_attendance(memberships: DataFrame, teams: DataFrame, event_rsvps: DataFrame, k: int) -> DataFrame:
    """Members, answers and acceptances by country, role and join period, for groups of at least ``k`` members."""
    return release_in_groups(member_cells(memberships, teams, event_rsvps), k)


ANONYMISED_ATTENDANCE_SQL_TEMPLATE = """
WITH answer AS (SELECT member_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE rsvp_status = 1) AS yes FROM event_rsvps GROUP BY 1),
by_day AS (SELECT upper(trim(country_code)) AS country, role_title AS role, CAST(timezone('UTC', joined_at) AS DATE) AS d,
                  COALESCE(n, 0) AS n, COALESCE(yes, 0) AS yes, COUNT(*) OVER (PARTITION BY country, role, d) AS size
           FROM memberships LEFT JOIN teams ON group_id = team_id LEFT JOIN answer ON membership_id = member_id),
by_month AS (SELECT * REPLACE (COUNT(*) OVER (PARTITION BY country, role, date_trunc('month', d)) AS size) FROM by_day WHERE size < {k}),
by_year AS (SELECT * REPLACE (COUNT(*) OVER (PARTITION BY country, role, year(d)) AS size) FROM by_month WHERE size < {k}),
undated AS (SELECT * REPLACE (COUNT(*) OVER (PARTITION BY country, role) AS size) FROM by_year WHERE size < {k}),
released AS (
  SELECT *, d AS lo, d AS hi FROM by_day WHERE size >= {k}
  UNION ALL SELECT *, date_trunc('month', d), last_day(d) FROM by_month WHERE size >= {k}
  UNION ALL SELECT *, make_date(year(d), 1, 1), make_date(year(d), 12, 31) FROM by_year WHERE size >= {k}
  UNION ALL SELECT *, NULL, NULL FROM undated WHERE size >= {k})
SELECT country, role, CAST(lo AS DATE), CAST(hi AS DATE), COUNT(*), SUM(n), SUM(yes) FROM released GROUP BY ALL
"""
