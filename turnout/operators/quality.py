"""Data-quality checks on the source tables.

Every check is a filter, a single aggregate or an anti join, so only counts or
the offending rows leave the executors. Checks on RSVPs join on ``event_id``,
where one shared event can hold a large share of all rows; adaptive query
execution splits that skewed partition at run time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.calendar import CALENDAR_END, CALENDAR_START
from turnout.functions.time import utc_date, whole_minutes_between

# Required columns per source table.
REQUIRED_COLUMNS = {
    "teams": ("team_id", "group_activity", "country_code", "created_at"),
    "team_events": ("event_id", "team_id", "event_start", "event_end", "created_at"),
    "memberships": ("membership_id", "group_id", "joined_at"),
    "event_rsvps": ("event_rsvp_id", "event_id", "member_id", "responded_at"),
}
# Allowed values per column; NULL passes.
ALLOWED_VALUES = {
    ("memberships", "role_title"): ("member", "admin"),
    ("event_rsvps", "rsvp_status"): (0, 1, 2),
}


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per rule (``not_null`` and ``allowed_values``), zeros included.

    One global aggregate per table (partial counts per task, then a final
    merge of one row per task), unpivoted to one row per rule.
    """
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        rules = [(c, "not_null", F.col(c).isNull()) for c in required]
        rules += [(c, "allowed_values", F.col(c).isNotNull() & ~F.col(c).isin(*values))
                  for (t, c), values in ALLOWED_VALUES.items() if t == table]
        counts = tables[table].agg(*[F.count_if(p).alias(f"v{i}") for i, (_, _, p) in enumerate(rules)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(f"v{i}").alias("n_violations"))
            for i, (c, rule, _) in enumerate(rules)
        ])).alias("r")
        parts.append(counts.select(stack).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def teams_without_admin(teams: DataFrame, memberships: DataFrame) -> DataFrame:
    """Teams with no membership whose role is exactly 'admin' (teams with no members too)."""
    admins = memberships.where(F.col("role_title") == "admin").select(F.col("group_id").alias("team_id"))
    return teams.join(admins, "team_id", "left_anti")


def late_rsvps(event_rsvps: DataFrame, team_events: DataFrame) -> DataFrame:
    """Answers given strictly after the event ended, with whole minutes late."""
    ends = team_events.select("event_id", "event_end")
    late = event_rsvps.join(ends, "event_id").where(F.col("responded_at") > F.col("event_end"))
    return late.select("event_rsvp_id", "event_id", "member_id", "rsvp_status", "responded_at", "event_end",
                       whole_minutes_between("responded_at", "event_end").alias("minutes_late"))


# (relation, referencing table, its key, its foreign id, referenced table, referenced key)
RELATIONS = (
    ("membership_team", "memberships", "membership_id", "group_id", "teams", "team_id"),
    ("event_team", "team_events", "event_id", "team_id", "teams", "team_id"),
    ("rsvp_event", "event_rsvps", "event_rsvp_id", "event_id", "team_events", "event_id"),
    ("rsvp_member", "event_rsvps", "event_rsvp_id", "member_id", "memberships", "membership_id"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose foreign id matches no row of the referenced table, per relation."""
    parts = []
    for relation, src, key, fk, dst, dst_key in RELATIONS:
        refs = tables[dst].select(F.col(dst_key).alias("missing_id")).where(F.col("missing_id").isNotNull())
        rows = tables[src].select(F.col(key).alias("row_id"), F.col(fk).alias("missing_id"))
        parts.append(rows.join(refs, "missing_id", "left_anti")
                     .select(F.lit(relation).alias("relation"), "row_id", "missing_id"))
    return reduce(DataFrame.unionByName, parts)


def reversed_events(team_events: DataFrame) -> DataFrame:
    """Events whose end is strictly before their start, with whole minutes of reversal."""
    rev = team_events.where(F.col("event_end") < F.col("event_start"))
    return rev.select(
        "event_id", "team_id", "event_start", "event_end",
        whole_minutes_between("event_start", "event_end").alias("minutes_reversed"),
        (utc_date("event_start") == utc_date("event_end")).alias("same_date"),
    )


# (table, dated column) whose UTC date places a row in or outside the calendar.
DATED_COLUMNS = (("memberships", "joined_at"), ("team_events", "event_start"), ("event_rsvps", "responded_at"))


def calendar_coverage_report(tables: dict[str, DataFrame], start: dt.date = CALENDAR_START,
                             end: dt.date = CALENDAR_END) -> DataFrame:
    """Rows per dated table that fall before or after the calendar."""
    parts = []
    for table, col in DATED_COLUMNS:
        d = utc_date(col)
        parts.append(tables[table].agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(d < F.lit(start)).alias("n_before"),
            F.count_if(d > F.lit(end)).alias("n_after"),
        ).select(F.lit(table).alias("table_name"), "n_rows", "n_before", "n_after"))
    return reduce(DataFrame.unionByName, parts)


def _not_null_sql(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'not_null' AS rule, "
            f"COUNT(*) FILTER (WHERE {col} IS NULL) AS n_violations FROM {table}")


CONSTRAINT_REPORT_SQL = "\nUNION ALL\n".join(
    [_not_null_sql(t, c) for t, cols in REQUIRED_COLUMNS.items() for c in cols]
    + ["SELECT 'memberships', 'role_title', 'allowed_values', COUNT(*) FILTER "
       "(WHERE role_title IS NOT NULL AND role_title NOT IN ('member', 'admin')) FROM memberships",
       "SELECT 'event_rsvps', 'rsvp_status', 'allowed_values', COUNT(*) FILTER "
       "(WHERE rsvp_status IS NOT NULL AND rsvp_status NOT IN (0, 1, 2)) FROM event_rsvps"])

TEAMS_WITHOUT_ADMIN_SQL = """
SELECT t.* FROM teams t
WHERE NOT EXISTS (SELECT 1 FROM memberships m WHERE m.group_id = t.team_id AND m.role_title = 'admin')
"""

LATE_RSVPS_SQL = """
SELECT r.event_rsvp_id, r.event_id, r.member_id, r.rsvp_status, r.responded_at, e.event_end,
       CAST(floor((epoch_us(r.responded_at) - epoch_us(e.event_end)) / 60000000.0) AS BIGINT) AS minutes_late
FROM event_rsvps r JOIN team_events e ON r.event_id = e.event_id
WHERE r.responded_at > e.event_end
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, s.{key} AS row_id, s.{fk} AS missing_id FROM {src} s "
    f"WHERE NOT EXISTS (SELECT 1 FROM {dst} d WHERE d.{dkey} = s.{fk})"
    for rel, src, key, fk, dst, dkey in RELATIONS)

REVERSED_EVENTS_SQL = """
SELECT event_id, team_id, event_start, event_end,
       CAST(floor((epoch_us(event_start) - epoch_us(event_end)) / 60000000.0) AS BIGINT) AS minutes_reversed,
       CAST(timezone('UTC', event_start) AS DATE) = CAST(timezone('UTC', event_end) AS DATE) AS same_date
FROM team_events WHERE event_end < event_start
"""

CALENDAR_COVERAGE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE CAST(timezone('UTC', {c}) AS DATE) < DATE '2020-01-01') AS n_before, "
    f"COUNT(*) FILTER (WHERE CAST(timezone('UTC', {c}) AS DATE) > DATE '2030-01-01') AS n_after FROM {t}"
    for t, c in DATED_COLUMNS)
