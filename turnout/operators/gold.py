"""Gold datasets: daily head counts, event days and RSVP counts.

All five take silver DataFrames, whose timestamps are UTC wall time, and are
bounded by the calendar (2020-01-01 to 2030-01-01 by default).

Two of them are defined as inequality joins to the calendar ("every day on or
after the join date", "every day between start and end"). A literal join
would test every row against every day, so they are rewritten:

* event days explode ``sequence(lo, hi)`` per event after clipping to the
  calendar, so the cost is proportional to the rows produced;
* head counts aggregate joins per (team, day), take a running sum per team
  over at most one row per calendar day, and expand each running value up to
  the team's next change. Work is proportional to memberships plus output rows,
  and no window partition holds more rows than the calendar has days, however
  large one team is.

Event days and answers compute their calendar columns from the date itself.
Head counts, which have a row for every team and day, look them up in the
calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.calendar import (
    CALENDAR_COLUMNS,
    CALENDAR_END,
    CALENDAR_START,
    calendar_columns,
    calendar_dates,
    in_calendar,
    iso_week,
    iso_year,
)

STATUS_UNANSWERED, STATUS_ACCEPTED, STATUS_DECLINED = 0, 1, 2

COUNT_COLUMNS = ("n_unanswered", "n_accepted", "n_declined", "n_sent")
HEADCOUNT_COLUMNS = ("n_total_members", "n_admins", "n_members")


def status_counts(value: str = "member_id") -> list[Column]:
    """Answers by status: 0, 1, 2, and all rows (a NULL status counts only in ``n_sent``)."""
    v, s = F.col(value), F.col("rsvp_status")
    return [
        F.count(F.when(s == STATUS_UNANSWERED, v)).alias("n_unanswered"),
        F.count(F.when(s == STATUS_ACCEPTED, v)).alias("n_accepted"),
        F.count(F.when(s == STATUS_DECLINED, v)).alias("n_declined"),
        F.count(v).alias("n_sent"),
    ]


def _clip_join_day(df: DataFrame, ts: str, start: dt.date, end: dt.date) -> DataFrame:
    # Joins after the calendar never count; earlier joins count from its first day.
    day = F.to_date(ts)
    return df.where(day <= F.lit(end)).withColumn("day", F.greatest(day, F.lit(start)))


def _running_headcount(changes: DataFrame, end: dt.date) -> DataFrame:
    """Turn per-(team, day) increments into spans of days with equal head counts.

    ``changes`` has ``team_id, day, d_total, d_admins, d_members``, at most one
    row per (team, day). The running sums hold from each change day to
    ``last_day``, the day before the team's next change (or the calendar end).

    Each change becomes hundreds of rows, so its size tells little about the work: Spark would merge the small partitions
    into about one per core, and a single one left over would double the time. A given number of them is never merged.
    """
    w = Window.partitionBy("team_id").orderBy("day")
    parts = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    running = changes.repartition(parts, "team_id").select(
        "team_id", "day",
        F.sum("d_total").over(w).alias("n_total_members"),
        F.sum("d_admins").over(w).alias("n_admins"),
        F.sum("d_members").over(w).alias("n_members"),
        F.lead("day").over(w).alias("next_day"),
    )
    return running.select("team_id", "day", F.coalesce(F.date_sub("next_day", 1), F.lit(end)).alias("last_day"),
                          *[F.col(c).cast("long").alias(c) for c in HEADCOUNT_COLUMNS])


def each_day(spans: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per team and calendar day from spans of equal head counts, which lie between ``start`` and ``end``.

    Every team repeats the same few thousand days, so their weeks, months and years are worked out once and looked up. Days
    are numbers here because Spark finds whole numbers in a broadcast table much faster than dates.
    """
    calendar = calendar_dates(spans.sparkSession, start, end).select(F.unix_date("event_date").alias("day_number"), *CALENDAR_COLUMNS)
    day_numbers = F.sequence(F.unix_date("day"), F.unix_date("last_day"))
    expanded = spans.select(F.explode(day_numbers).alias("day_number"), "team_id", *HEADCOUNT_COLUMNS)
    return expanded.join(F.broadcast(calendar), "day_number").select(*CALENDAR_COLUMNS, "team_id", *HEADCOUNT_COLUMNS)


def membership_stats(memberships: DataFrame, start: dt.date = CALENDAR_START,
                     end: dt.date = CALENDAR_END, as_spans: bool = False) -> DataFrame:
    """Per team and calendar day, distinct members who joined on or before the day.

    ``memberships`` is silver (``member_id, team_id, role_title, joined_at``).
    A member counts from its earliest join date; by role, from its earliest
    join date with that role. A NULL role counts only in the total. Rows run
    from the team's first join to the calendar end. With ``as_spans``, days
    with equal counts stay together, for :func:`each_day` or a writer to expand.
    """
    spans = _running_headcount(headcount_changes(memberships, start, end), end)
    return spans if as_spans else each_day(spans, start, end)


def headcount_changes(memberships: DataFrame, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    """Increments of :func:`membership_stats` per (team, day) on which they change.

    ``team_id, day, d_total, d_admins, d_members``: at most one row per team
    and calendar day, so a running sum over it answers any head-count lookup.
    """
    m = _clip_join_day(memberships.where(F.col("member_id").isNotNull()), "joined_at", start, end)
    role = F.col("role_title")
    firsts = m.groupBy("team_id", "member_id").agg(
        F.min("day").alias("first_any"),
        F.min(F.when(role == "admin", F.col("day"))).alias("first_admin"),
        F.min(F.when(role == "member", F.col("day"))).alias("first_member"),
    )
    starts = firsts.select(
        "team_id",
        F.explode(F.array(
            F.struct(F.col("first_any").alias("day"), F.lit("total").alias("kind")),
            F.struct(F.col("first_admin").alias("day"), F.lit("admin").alias("kind")),
            F.struct(F.col("first_member").alias("day"), F.lit("member").alias("kind")),
        )).alias("s"),
    ).where(F.col("s.day").isNotNull())
    return starts.groupBy("team_id", F.col("s.day").alias("day")).agg(
        F.count_if(F.col("s.kind") == "total").alias("d_total"),
        F.count_if(F.col("s.kind") == "admin").alias("d_admins"),
        F.count_if(F.col("s.kind") == "member").alias("d_members"),
    )


def team_composition_stats(memberships: DataFrame, start: dt.date = CALENDAR_START,
                           end: dt.date = CALENDAR_END, as_spans: bool = False) -> DataFrame:
    """Like :func:`membership_stats` but counting membership rows, repeats included."""
    m = _clip_join_day(memberships.where(F.col("member_id").isNotNull()), "joined_at", start, end)
    role = F.col("role_title")
    changes = m.groupBy("team_id", "day").agg(
        F.count("member_id").alias("d_total"),
        F.count_if(role == "admin").alias("d_admins"),
        F.count_if(role == "member").alias("d_members"),
    )
    spans = _running_headcount(changes, end)
    return spans if as_spans else each_day(spans, start, end)


def event_stats(events: DataFrame, start: dt.date = CALENDAR_START,
                end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per event and calendar day from its start date to its end date.

    An event whose end date precedes its start date has no rows; one reversed
    within a single date has one row. Days outside the calendar are dropped.
    """
    s, e = F.to_date("event_start"), F.to_date("event_end")
    lo, hi = F.greatest(s, F.lit(start)), F.least(e, F.lit(end))
    spans = events.where(s.isNotNull() & e.isNotNull() & (lo <= hi)).select(
        "event_id", "team_id", lo.alias("lo"), hi.alias("hi"))
    days = spans.select(F.explode(F.sequence("lo", "hi")).alias("event_date"), "team_id", "event_id")
    return days.select(*calendar_columns("event_date"), "team_id", "event_id")


def daily_rsvp_stats(event_rsvps: DataFrame, start: dt.date = CALENDAR_START,
                     end: dt.date = CALENDAR_END) -> DataFrame:
    """RSVP rows by status per event and response day (not cumulative).

    Partial aggregation before the shuffle keeps a hot event cheap: each map
    task sends one row per (day, event) it saw.
    """
    day = F.to_date("responded_at")
    r = event_rsvps.select("event_id", "member_id", "rsvp_status", day.alias("day")).where(
        in_calendar("day", start, end))
    agg = r.groupBy("day", "event_id").agg(*status_counts())
    return agg.select(*calendar_columns("day"), "event_id", *COUNT_COLUMNS)


def weekly_activity_stats(event_rsvps: DataFrame, memberships: DataFrame,
                          start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """RSVP rows by status per member and ISO week of response, with the member's own team.

    Answers are aggregated per (member, week) before the join to memberships,
    so the join moves one row per member-week instead of one per answer, and a
    member with many answers cannot skew it. Memberships are reduced to
    (member, team, multiplicity) so that a repeated membership row still counts
    each answer once per row, as an inner join would.
    """
    day = F.to_date("responded_at")
    r = event_rsvps.select("member_id", "rsvp_status", day.alias("day")).where(
        in_calendar("day", start, end) & F.col("member_id").isNotNull())
    per_week = r.groupBy("member_id", iso_year("day").alias("event_year"),
                         iso_week("day").alias("event_week")).agg(*status_counts())
    m = memberships.where(F.col("member_id").isNotNull()).groupBy("member_id", "team_id").agg(
        F.count(F.lit(1)).alias("mult"))
    joined = per_week.join(m, "member_id")
    return joined.select(
        "member_id", "team_id", "event_year", "event_week",
        *[(F.col(c) * F.col("mult")).alias(c) for c in COUNT_COLUMNS],
    )


CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS event_date,
       CAST(isoyear(d) AS INTEGER) AS event_year,
       CAST(month(d) AS INTEGER) AS event_month,
       CAST(week(d) AS INTEGER) AS event_week
FROM generate_series(DATE '2020-01-01', DATE '2030-01-01', INTERVAL 1 DAY) t(d)
"""

# Brute-force statements of the gold datasets over the raw tables, written as
# the literal calendar joins; used to test the rewritten Spark plans.
MEMBERSHIP_STATS_SQL = f"""
WITH cal AS ({CALENDAR_SQL}),
m AS (SELECT membership_id AS member_id, group_id AS team_id, role_title,
             CAST(timezone('UTC', joined_at) AS DATE) AS join_date FROM memberships)
SELECT c.event_date, c.event_week, c.event_month, c.event_year, m.team_id,
       COUNT(DISTINCT m.member_id) AS n_total_members,
       COUNT(DISTINCT m.member_id) FILTER (WHERE m.role_title = 'admin') AS n_admins,
       COUNT(DISTINCT m.member_id) FILTER (WHERE m.role_title = 'member') AS n_members
FROM m JOIN cal c ON c.event_date >= m.join_date
GROUP BY 1, 2, 3, 4, 5
"""

TEAM_COMPOSITION_STATS_SQL = f"""
WITH cal AS ({CALENDAR_SQL}),
m AS (SELECT membership_id AS member_id, group_id AS team_id, role_title,
             CAST(timezone('UTC', joined_at) AS DATE) AS join_date FROM memberships)
SELECT c.event_date, c.event_week, c.event_month, c.event_year, m.team_id,
       COUNT(m.member_id) AS n_total_members,
       COUNT(m.member_id) FILTER (WHERE m.role_title = 'admin') AS n_admins,
       COUNT(m.member_id) FILTER (WHERE m.role_title = 'member') AS n_members
FROM m JOIN cal c ON c.event_date >= m.join_date
GROUP BY 1, 2, 3, 4, 5
"""

EVENT_STATS_SQL = f"""
WITH cal AS ({CALENDAR_SQL})
SELECT c.event_date, c.event_week, c.event_month, c.event_year, e.team_id, e.event_id
FROM team_events e JOIN cal c
  ON c.event_date >= CAST(timezone('UTC', e.event_start) AS DATE)
 AND c.event_date <= CAST(timezone('UTC', e.event_end) AS DATE)
"""

DAILY_RSVP_STATS_SQL = f"""
WITH cal AS ({CALENDAR_SQL})
SELECT c.event_date, c.event_week, c.event_month, c.event_year, r.event_id,
       COUNT(r.member_id) FILTER (WHERE r.rsvp_status = 0) AS n_unanswered,
       COUNT(r.member_id) FILTER (WHERE r.rsvp_status = 1) AS n_accepted,
       COUNT(r.member_id) FILTER (WHERE r.rsvp_status = 2) AS n_declined,
       COUNT(r.member_id) AS n_sent
FROM event_rsvps r JOIN cal c ON CAST(timezone('UTC', r.responded_at) AS DATE) = c.event_date
GROUP BY 1, 2, 3, 4, 5
"""

WEEKLY_ACTIVITY_STATS_SQL = f"""
WITH cal AS ({CALENDAR_SQL})
SELECT r.member_id, m.group_id AS team_id, c.event_year, c.event_week,
       COUNT(r.member_id) FILTER (WHERE r.rsvp_status = 0) AS n_unanswered,
       COUNT(r.member_id) FILTER (WHERE r.rsvp_status = 1) AS n_accepted,
       COUNT(r.member_id) FILTER (WHERE r.rsvp_status = 2) AS n_declined,
       COUNT(r.member_id) AS n_sent
FROM event_rsvps r
JOIN memberships m ON r.member_id = m.membership_id
JOIN cal c ON CAST(timezone('UTC', r.responded_at) AS DATE) = c.event_date
GROUP BY 1, 2, 3, 4
"""
