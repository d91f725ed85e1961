"""Activity reports: RSVP facts enriched with the organiser's country, and the
per-country, per-team, per-event, per-member and per-month reports built on
the gold datasets.

Every report is grouping, joining or windowing on the executors. Windows are
partitioned so that no partition can grow with the data: per member (at most
one row per active week), or per team over at most one row per calendar day
or month. Joins on ``event_id`` meet one shared event that holds a large share
of all answers, so answers are aggregated per event before they join, or the
join is left to adaptive execution to split the hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.calendar import CALENDAR_END, CALENDAR_START, in_calendar, iso_week_monday
from turnout.functions.text import label_text
from turnout.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_div,
    instant_from_ntz,
    micros_between,
    utc_month_start,
)
from turnout.operators.gold import STATUS_ACCEPTED, STATUS_DECLINED, headcount_changes

# Team size bands by members as of a date, smallest first.
SIZE_BANDS = (("1", 1, 1), ("2-5", 2, 5), ("6-10", 6, 10), ("11-25", 11, 25), ("26-100", 26, 100),
              ("101-1000", 101, 1000), (">1000", 1001, None))
INACTIVE_DAYS = 90
OVERLAP_BIN_HOURS = 24


def normalised_country(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def event_countries(team_events: DataFrame, teams: DataFrame) -> DataFrame:
    """``event_id, team_id, country_code`` for every event; NULL country for unknown teams."""
    t = teams.select("team_id", normalised_country("country_code").alias("country_code"))
    return team_events.select("event_id", "team_id").join(t, "team_id", "left")


def denormalised_rsvp_facts(event_rsvps: DataFrame, team_events: DataFrame, teams: DataFrame) -> DataFrame:
    """Every RSVP row with its event team's country and its UTC response month.

    Event ids are unique, so the left join keeps exactly one row per answer.
    """
    ec = event_countries(team_events, teams).select("event_id", "country_code")
    return event_rsvps.join(ec, "event_id", "left").select(
        "event_rsvp_id", "event_id", "member_id", "rsvp_status", "responded_at", "country_code",
        utc_month_start("responded_at").alias("response_month"))


def denormalised_memberships(memberships: DataFrame, teams: DataFrame) -> DataFrame:
    """Memberships with their team's country and UTC join month."""
    t = teams.select(F.col("team_id").alias("group_id"), normalised_country("country_code").alias("country_code"))
    return memberships.join(t, "group_id", "left").select(
        *memberships.columns, "country_code", utc_month_start("joined_at").alias("join_month"))


def denormalised_events(team_events: DataFrame, teams: DataFrame) -> DataFrame:
    """Events with their team's country and UTC start month."""
    t = teams.select("team_id", normalised_country("country_code").alias("country_code"))
    return team_events.join(t, "team_id", "left").select(
        *team_events.columns, "country_code", utc_month_start("event_start").alias("start_month"))


def country_monthly_activity(facts: DataFrame) -> DataFrame:
    """Answers, acceptances, distinct events and distinct members per country and month."""
    return facts.groupBy("country_code", "response_month").agg(
        F.count(F.lit(1)).alias("n_rsvps"),
        F.count_if(F.col("rsvp_status") == STATUS_ACCEPTED).alias("n_accepted"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("member_id").alias("n_members"),
    )


def _headcount_as_of(changes: DataFrame, days: DataFrame) -> DataFrame:
    """Head count of each (team_id, day) row of ``days`` from per-day increments.

    Increments and lookups are unioned per team and ordered by day (increments
    first on the same day); a running sum then answers every lookup. A team's
    partition holds at most two rows per calendar day.
    """
    inc = changes.select("team_id", "day", F.col("d_total").cast("long").alias("d"), F.lit(0).alias("kind"))
    ask = days.select("team_id", "day", F.lit(0).cast("long").alias("d"), F.lit(1).alias("kind"))
    w = (Window.partitionBy("team_id").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = inc.unionByName(ask).select("team_id", "day", "kind", F.sum("d").over(w).alias("n_total_members"))
    return both.where(F.col("kind") == 1).drop("kind")


def team_daily_activity(memberships: DataFrame, event_stats: DataFrame, event_rsvps: DataFrame,
                        events: DataFrame, start: dt.date = CALENDAR_START,
                        end: dt.date = CALENDAR_END) -> DataFrame:
    """Per team and day with an event running or an answer to its events.

    Answers are counted per (event, day) before they meet the events, so the
    join moves one row per event-day rather than one per answer.
    """
    ev = event_stats.groupBy("team_id", F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"))
    day = F.to_date("responded_at")
    per_event_day = (event_rsvps.select("event_id", "rsvp_status", day.alias("day"))
                     .where(in_calendar("day", start, end))
                     .groupBy("event_id", "day")
                     .agg(F.count(F.lit(1)).alias("n_rsvps"),
                          F.count_if(F.col("rsvp_status") == STATUS_ACCEPTED).alias("n_accepted")))
    answers = per_event_day.join(events.select("event_id", "team_id"), "event_id").groupBy("team_id", "day").agg(
        F.sum("n_rsvps").alias("n_rsvps"), F.sum("n_accepted").alias("n_accepted"))
    days = ev.join(answers, ["team_id", "day"], "full")
    heads = _headcount_as_of(headcount_changes(memberships, start, end), days.select("team_id", "day"))
    return days.join(heads, ["team_id", "day"], "left").select(
        "team_id", F.col("day").alias("event_date"),
        F.coalesce("n_total_members", F.lit(0)).cast("long").alias("n_total_members"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_events", "n_rsvps", "n_accepted")])


def event_attendance_funnel(team_events: DataFrame, current_status: DataFrame) -> DataFrame:
    """Per event: members asked, final answers by status and all answers given.

    ``current_status`` is one row per (event, member) with the latest status
    and ``n_answers``; events without answers get zeros.
    """
    s = F.col("rsvp_status")
    per_event = current_status.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_invited"),
        F.count_if(s == STATUS_ACCEPTED).alias("n_accepted"),
        F.count_if(s == STATUS_DECLINED).alias("n_declined"),
        F.count_if(s.isNull() | ~s.isin(STATUS_ACCEPTED, STATUS_DECLINED)).alias("n_pending"),
        F.sum("n_answers").alias("n_answers"),
    )
    counts = ("n_invited", "n_accepted", "n_declined", "n_pending", "n_answers")
    return team_events.select("event_id", "team_id").join(per_event, "event_id", "left").select(
        "event_id", "team_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def member_cohort_retention(memberships: DataFrame, event_rsvps: DataFrame) -> DataFrame:
    """Share of each join-month cohort with an acceptance k months after joining.

    k runs from 0 to the months between the cohort and the latest response
    month in the answers. Acceptances are reduced to distinct (member, month)
    before they join the members.
    """
    members = memberships.select(F.col("membership_id").alias("member_id"),
                                 utc_month_start("joined_at").alias("cohort_month"))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_members"))
    last_month = event_rsvps.select(F.max(utc_month_start("responded_at"))).scalar()
    k_max = F.months_between(last_month, F.col("cohort_month")).cast("int")
    grid = sizes.where(k_max >= 0).select(
        "cohort_month", "n_members", F.explode(F.sequence(F.lit(0), k_max)).alias("months_since_join"))
    active = (event_rsvps.where(F.col("rsvp_status") == STATUS_ACCEPTED)
              .select("member_id", utc_month_start("responded_at").alias("month")).distinct())
    k = F.months_between("month", "cohort_month").cast("int")
    hits = active.join(members, "member_id").where(F.col("month") >= F.col("cohort_month")).groupBy(
        "cohort_month", k.alias("months_since_join")).agg(F.count(F.lit(1)).alias("n_active"))
    out = grid.join(hits, ["cohort_month", "months_since_join"], "left")
    n_active = F.coalesce("n_active", F.lit(0)).cast("long")
    return out.select("cohort_month", F.col("months_since_join").cast("int"), "n_members",
                      n_active.alias("n_active"), (n_active / F.col("n_members")).cast("double").alias("active_share"))


def member_acceptance_streaks(weekly_activity_stats: DataFrame) -> DataFrame:
    """Longest run of consecutive ISO weeks with an acceptance, per member.

    Gaps and islands: Monday minus seven days per rank is constant within a
    run. The window is per member, one row per active week.
    """
    weeks = (weekly_activity_stats.where(F.col("n_accepted") >= 1)
             .select("member_id", "team_id", iso_week_monday("event_year", "event_week").alias("monday"))
             .dropDuplicates(["member_id", "team_id", "monday"]))
    w = Window.partitionBy("member_id", "team_id").orderBy("monday")
    island = F.date_sub("monday", (F.row_number().over(w) * 7).cast("int"))
    runs = weeks.select("member_id", "team_id", "monday", island.alias("island")).groupBy(
        "member_id", "team_id", "island").agg(F.count(F.lit(1)).alias("length"), F.max("monday").alias("end"))
    best = F.max(F.struct("length", "end"))
    return runs.groupBy("member_id", "team_id").agg(
        F.sum("length").alias("n_active_weeks"), best.alias("b")).select(
        "member_id", "team_id", F.col("n_active_weeks").cast("long"),
        F.col("b.length").cast("long").alias("longest_streak"), F.col("b.end").alias("streak_end"))


def team_first_event_latency(teams: DataFrame, team_events: DataFrame) -> DataFrame:
    """Events per team, the first start, and whole days from creation to it."""
    firsts = team_events.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("event_start").alias("first_event_start"))
    t = teams.select("team_id", instant_from_ntz("created_at").alias("created"))
    days = floor_div(micros_between("first_event_start", "created"), MICROS_PER_DAY)
    return t.join(firsts, "team_id", "left").select(
        "team_id", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"), "first_event_start",
        days.alias("days_to_first_event"))


def overlapping_team_events(team_events: DataFrame, bin_hours: int = OVERLAP_BIN_HOURS) -> DataFrame:
    """Unordered pairs of events of one team whose spans share some time.

    A range join by time bins: each event is listed in every bin its span
    touches, candidate pairs meet on (team, bin), and a pair is kept only in
    the bin holding the later of the two starts, so it is emitted once. Work
    grows with the events per team and bin, not with all pairs of a team.
    Spans that only touch, and events with equal start and end, overlap
    nothing; reversed events are ignored.
    """
    bin_us = bin_hours * 3600 * 1_000_000
    s_us, e_us = F.unix_micros("event_start"), F.unix_micros("event_end")
    spans = team_events.where(F.col("event_end") > F.col("event_start")).select(
        "team_id", "event_id", s_us.alias("s"), e_us.alias("e"))
    binned = spans.select("*", F.explode(F.sequence(floor_div("s", bin_us), floor_div(F.col("e") - 1, bin_us)))
                          .alias("bin"))
    a, b = binned.alias("a"), binned.alias("b")
    cond = ((F.col("a.team_id") == F.col("b.team_id")) & (F.col("a.bin") == F.col("b.bin"))
            & (F.col("a.event_id") < F.col("b.event_id"))
            & (F.col("a.s") < F.col("b.e")) & (F.col("b.s") < F.col("a.e"))
            & (floor_div(F.greatest("a.s", "b.s"), bin_us) == F.col("a.bin")))
    shared = F.least("a.e", "b.e") - F.greatest("a.s", "b.s")
    return a.join(b, cond).select(
        F.col("a.team_id").alias("team_id"), F.col("a.event_id").alias("event_id_a"),
        F.col("b.event_id").alias("event_id_b"), floor_div(shared, MICROS_PER_MINUTE).alias("overlap_minutes"))


def inactive_teams(teams: DataFrame, team_events: DataFrame, as_of: dt.datetime,
                   days: int = INACTIVE_DAYS) -> DataFrame:
    """Teams with no event starting in the ``days`` days before ``as_of``."""
    as_of_col = F.lit(as_of)
    last = team_events.where(F.col("event_start") < as_of_col).groupBy("team_id").agg(
        F.max("event_start").alias("last_event_start"))
    out = teams.select("team_id").join(last, "team_id", "left")
    cutoff = F.unix_micros(as_of_col) - F.lit(days * MICROS_PER_DAY)
    return out.where(F.col("last_event_start").isNull() | (F.unix_micros("last_event_start") < cutoff)).select(
        "team_id", "last_event_start",
        floor_div(F.unix_micros(as_of_col) - F.unix_micros("last_event_start"), MICROS_PER_DAY)
        .alias("days_inactive"))


def admin_coverage_by_month(memberships: DataFrame, first_month: dt.date = CALENDAR_START,
                            last_month: dt.date = dt.date(2029, 12, 1)) -> DataFrame:
    """Per month, teams with members on its last day and the share with an admin.

    Head-count increments are summed per (team, month) and run per team over
    at most one row per month, then each running value is expanded up to the
    team's next change, as for daily head counts.
    """
    changes = headcount_changes(memberships, CALENDAR_START, CALENDAR_END).select(
        "team_id", F.trunc("day", "month").alias("month"), "d_admins").where(F.col("month") <= F.lit(last_month))
    monthly = changes.groupBy("team_id", "month").agg(F.sum("d_admins").alias("d_admins"))
    w = Window.partitionBy("team_id").orderBy("month")
    running = monthly.select("team_id", "month", F.sum("d_admins").over(w).alias("n_admins"),
                             F.lead("month").over(w).alias("next_month"))
    until = F.coalesce(F.add_months("next_month", -1), F.lit(last_month))
    expanded = running.select(F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
                              "n_admins")
    per_month = expanded.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_teams"), F.count_if(F.col("n_admins") >= 1).alias("n_with_admin"))
    n_months = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 1
    spark = memberships.sparkSession
    months = spark.range(n_months, numPartitions=1).select(
        F.add_months(F.lit(first_month), F.col("id").cast("int")).alias("month"))
    out = months.join(per_month, "month", "left")
    n_teams = F.coalesce("n_teams", F.lit(0)).cast("long")
    n_with = F.coalesce("n_with_admin", F.lit(0)).cast("long")
    return out.select("month", n_teams.alias("n_teams"), n_with.alias("n_with_admin"),
                      F.when(n_teams > 0, n_with / n_teams).cast("double").alias("admin_share"))


def activity_catalog(teams: DataFrame) -> DataFrame:
    """Normalised activity labels with the teams and distinct raw spellings behind each.

    Teams are counted per raw spelling first, so normalisation runs once per
    distinct spelling and the label grouping moves one row per spelling.
    """
    spellings = teams.groupBy("group_activity").agg(F.count(F.lit(1)).alias("n"))
    labelled = spellings.select(F.coalesce(label_text("group_activity"), F.lit("")).alias("label"),
                                "group_activity", "n")
    return labelled.groupBy("label").agg(F.sum("n").cast("long").alias("n_teams"),
                                         F.count("group_activity").cast("long").alias("n_spellings"))


def size_band(size) -> F.Column:
    size = F.col(size) if isinstance(size, str) else size
    band = None
    for name, lo, hi in SIZE_BANDS:
        test = size >= lo if hi is None else size.between(lo, hi)
        band = F.when(test, name) if band is None else band.when(test, name)
    return band


def team_size_distribution(memberships: DataFrame, as_of: dt.date) -> DataFrame:
    """Teams and summed members per size band of head count on ``as_of``; all bands listed."""
    sizes = (headcount_changes(memberships, CALENDAR_START, CALENDAR_END)
             .where(F.col("day") <= F.lit(as_of))
             .groupBy("team_id").agg(F.sum("d_total").alias("size")))
    per_band = sizes.groupBy(size_band("size").alias("size_band")).agg(
        F.count(F.lit(1)).alias("n_teams"), F.sum("size").alias("n_members"))
    spark = memberships.sparkSession
    bands = spark.createDataFrame([(b[0],) for b in SIZE_BANDS], "size_band string")
    return bands.join(per_band, "size_band", "left").select(
        "size_band", F.coalesce("n_teams", F.lit(0)).cast("long").alias("n_teams"),
        F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"))


# Brute-force statements of the reports over the raw tables, for tests.
DENORMALISED_RSVP_FACTS_SQL = """
SELECT r.event_rsvp_id, r.event_id, r.member_id, r.rsvp_status, r.responded_at,
       upper(trim(t.country_code)) AS country_code,
       CAST(date_trunc('month', timezone('UTC', r.responded_at)) AS DATE) AS response_month
FROM event_rsvps r LEFT JOIN team_events e ON r.event_id = e.event_id LEFT JOIN teams t ON e.team_id = t.team_id
"""

COUNTRY_MONTHLY_ACTIVITY_SQL = f"""
SELECT country_code, response_month, COUNT(*) AS n_rsvps, COUNT(*) FILTER (WHERE rsvp_status = 1) AS n_accepted,
       COUNT(DISTINCT event_id) AS n_events, COUNT(DISTINCT member_id) AS n_members
FROM ({DENORMALISED_RSVP_FACTS_SQL}) f GROUP BY 1, 2
"""

TEAM_DAILY_ACTIVITY_SQL_TEMPLATE = """
WITH es AS ({event_stats}), ms AS ({membership_stats}),
ev AS (SELECT team_id, event_date, COUNT(*) AS n_events FROM es GROUP BY 1, 2),
an AS (SELECT e.team_id, CAST(timezone('UTC', r.responded_at) AS DATE) AS event_date, COUNT(*) AS n_rsvps,
              COUNT(*) FILTER (WHERE r.rsvp_status = 1) AS n_accepted
       FROM event_rsvps r JOIN team_events e ON r.event_id = e.event_id
       WHERE CAST(timezone('UTC', r.responded_at) AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
       GROUP BY 1, 2),
d AS (SELECT team_id, event_date FROM ev UNION SELECT team_id, event_date FROM an)
SELECT d.team_id, d.event_date, COALESCE(ms.n_total_members, 0) AS n_total_members,
       COALESCE(ev.n_events, 0) AS n_events, COALESCE(an.n_rsvps, 0) AS n_rsvps,
       COALESCE(an.n_accepted, 0) AS n_accepted
FROM d LEFT JOIN ev ON d.team_id = ev.team_id AND d.event_date = ev.event_date
LEFT JOIN an ON d.team_id = an.team_id AND d.event_date = an.event_date
LEFT JOIN ms ON d.team_id = ms.team_id AND d.event_date = ms.event_date
"""

EVENT_ATTENDANCE_FUNNEL_SQL_TEMPLATE = """
WITH cs AS ({current_rsvp_status})
SELECT e.event_id, e.team_id, COUNT(cs.member_id) AS n_invited,
       COUNT(cs.member_id) FILTER (WHERE cs.rsvp_status = 1) AS n_accepted,
       COUNT(cs.member_id) FILTER (WHERE cs.rsvp_status = 2) AS n_declined,
       COUNT(cs.member_id) FILTER (WHERE cs.rsvp_status = 0 OR cs.rsvp_status IS NULL) AS n_pending,
       COALESCE(SUM(cs.n_answers), 0) AS n_answers
FROM team_events e LEFT JOIN cs ON e.event_id = cs.event_id GROUP BY 1, 2
"""

MEMBER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT membership_id AS member_id,
                  CAST(date_trunc('month', timezone('UTC', joined_at)) AS DATE) AS cohort_month FROM memberships),
last AS (SELECT MAX(CAST(date_trunc('month', timezone('UTC', responded_at)) AS DATE)) AS last_month FROM event_rsvps),
sizes AS (SELECT cohort_month, COUNT(*) AS n_members FROM m GROUP BY 1),
grid AS (SELECT s.cohort_month, s.n_members, CAST(k AS INTEGER) AS months_since_join
         FROM sizes s, last, range(0, 1 + date_diff('month', s.cohort_month, last.last_month)) t(k)),
act AS (SELECT DISTINCT member_id, CAST(date_trunc('month', timezone('UTC', responded_at)) AS DATE) AS month
        FROM event_rsvps WHERE rsvp_status = 1)
SELECT g.cohort_month, g.months_since_join, g.n_members,
       COUNT(a.member_id) AS n_active, COUNT(a.member_id) / g.n_members AS active_share
FROM grid g LEFT JOIN (act a JOIN m ON a.member_id = m.member_id)
  ON m.cohort_month = g.cohort_month AND a.month = g.cohort_month + to_months(g.months_since_join)
GROUP BY 1, 2, 3
"""

MEMBER_ACCEPTANCE_STREAKS_SQL_TEMPLATE = """
WITH wk AS (SELECT DISTINCT member_id, team_id,
              CAST(DATE_TRUNC('week', MAKE_DATE(event_year, 1, 4)) AS DATE) + INTERVAL ((event_week - 1) * 7) DAY AS monday
            FROM ({weekly_activity_stats}) s WHERE n_accepted >= 1),
isl AS (SELECT member_id, team_id, monday,
               monday - INTERVAL (7 * ROW_NUMBER() OVER (PARTITION BY member_id, team_id ORDER BY monday)) DAY AS island
        FROM wk),
runs AS (SELECT member_id, team_id, COUNT(*) AS length, CAST(MAX(monday) AS DATE) AS run_end
         FROM isl GROUP BY member_id, team_id, island)
SELECT member_id, team_id, SUM(length) AS n_active_weeks, MAX(length) AS longest_streak,
       arg_max(run_end, length * 100000 + date_diff('day', DATE '2000-01-01', run_end)) AS streak_end
FROM runs GROUP BY 1, 2
"""

TEAM_FIRST_EVENT_LATENCY_SQL = """
SELECT t.team_id, COUNT(e.event_id) AS n_events, MIN(e.event_start) AS first_event_start,
       CAST(floor((epoch_us(MIN(e.event_start)) - epoch_us(timezone('UTC', t.created_at))) / 86400000000.0) AS BIGINT)
         AS days_to_first_event
FROM teams t LEFT JOIN team_events e ON t.team_id = e.team_id GROUP BY t.team_id, t.created_at
"""

OVERLAPPING_TEAM_EVENTS_SQL = """
SELECT a.team_id, a.event_id AS event_id_a, b.event_id AS event_id_b,
       CAST(floor((epoch_us(least(a.event_end, b.event_end)) - epoch_us(greatest(a.event_start, b.event_start)))
                  / 60000000.0) AS BIGINT) AS overlap_minutes
FROM team_events a JOIN team_events b
  ON a.team_id = b.team_id AND a.event_id < b.event_id
 AND a.event_start < b.event_end AND b.event_start < a.event_end
WHERE a.event_end > a.event_start AND b.event_end > b.event_start
"""

INACTIVE_TEAMS_SQL_TEMPLATE = """
WITH l AS (SELECT team_id, MAX(event_start) AS last_event_start FROM team_events
           WHERE event_start < TIMESTAMPTZ '{as_of}' GROUP BY 1)
SELECT t.team_id, l.last_event_start,
       CAST(floor((epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(l.last_event_start)) / 86400000000.0) AS BIGINT)
         AS days_inactive
FROM teams t LEFT JOIN l ON t.team_id = l.team_id
WHERE l.last_event_start IS NULL OR l.last_event_start < TIMESTAMPTZ '{as_of}' - INTERVAL 90 DAY
"""

ADMIN_COVERAGE_BY_MONTH_SQL_TEMPLATE = """
WITH ms AS ({membership_stats}),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2020-01-01', DATE '2029-12-01', INTERVAL 1 MONTH) t(m))
SELECT mo.month, COUNT(ms.team_id) AS n_teams, COUNT(ms.team_id) FILTER (WHERE ms.n_admins >= 1) AS n_with_admin,
       CASE WHEN COUNT(ms.team_id) > 0
            THEN COUNT(ms.team_id) FILTER (WHERE ms.n_admins >= 1) / COUNT(ms.team_id) END AS admin_share
FROM months mo LEFT JOIN ms ON ms.event_date = CAST(mo.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
GROUP BY 1
"""

TEAM_SIZE_DISTRIBUTION_SQL_TEMPLATE = """
WITH ms AS ({membership_stats}),
s AS (SELECT n_total_members AS size FROM ms WHERE event_date = DATE '{as_of}'),
bands(size_band, lo, hi) AS (VALUES ('1', 1, 1), ('2-5', 2, 5), ('6-10', 6, 10), ('11-25', 11, 25),
                                    ('26-100', 26, 100), ('101-1000', 101, 1000), ('>1000', 1001, NULL))
SELECT b.size_band, COUNT(s.size) AS n_teams, COALESCE(SUM(s.size), 0) AS n_members
FROM bands b LEFT JOIN s ON s.size >= b.lo AND (b.hi IS NULL OR s.size <= b.hi) GROUP BY 1
"""
