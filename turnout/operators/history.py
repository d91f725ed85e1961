"""RSVP history: type 2 versions, latest answers, transitions and sign-up rates.

Versions are computed with windows per (event, member) pair, whose partitions
are small even for the busiest event because the event's answers spread over
its members. Per-event results (the sign-up rate) are built from per-day
deltas that are aggregated before any per-event window, so a hot event adds
at most one row per day to its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.time import utc_date
from turnout.operators.key_marks import key_marks, marked

PAIR = ("event_id", "member_id")


def _pair_window():
    return Window.partitionBy(*PAIR).orderBy("responded_at", "event_rsvp_id")


def _changes(event_rsvps: DataFrame) -> DataFrame:
    """Rows that open a version, with the status they replace (``prev_status``)."""
    w = _pair_window()
    rows = event_rsvps.select(
        "event_rsvp_id", *PAIR, "rsvp_status", "responded_at",
        F.row_number().over(w).alias("rn"),
        F.lag("rsvp_status").over(w).alias("prev_status"),
    )
    return rows.where((F.col("rn") == 1) | ~F.col("rsvp_status").eqNullSafe(F.col("prev_status")))


def rsvp_history_scd2(event_rsvps: DataFrame) -> DataFrame:
    """One version per status change of each (event, member), half-open validity.

    Rows are ordered by ``responded_at`` at full precision, then
    ``event_rsvp_id``. The first row and every row whose status differs from
    the preceding row's (two NULLs are equal) open a version.
    """
    w = Window.partitionBy(*PAIR).orderBy("valid_from", "event_rsvp_id")
    versions = _changes(event_rsvps).select(
        "event_rsvp_id", *PAIR, "rsvp_status", F.col("responded_at").alias("valid_from"))
    nxt = F.lead("valid_from").over(w)
    return versions.select(
        "event_rsvp_id", *PAIR, "rsvp_status", "valid_from",
        nxt.alias("valid_to"),
        F.lead(F.lit(True)).over(w).isNull().alias("is_current"),
    )


def version_changes(history: DataFrame, before: DataFrame, after: DataFrame, keys: DataFrame) -> DataFrame:
    """Versions of ``history`` that no longer hold and those in their place (``is_new``), once RSVP rows ``keys`` changed.

    Only pairs that had or have such a row are shuffled and sorted anew, and a few more that share a mark with them: their
    versions come out as they were. A version that merely closes is there twice, with its old and its new end.
    """
    changed = key_marks(keys, "event_rsvp_id")
    pairs = key_marks(marked(before, changed, "event_rsvp_id").select(*PAIR).unionByName(
        marked(after, changed, "event_rsvp_id").select(*PAIR)), *PAIR)
    old = marked(history, pairs, *PAIR)
    new = rsvp_history_scd2(marked(after, pairs, *PAIR)).select(history.columns)
    balance = old.withColumn("n", F.lit(-1)).unionByName(new.withColumn("n", F.lit(1))).groupBy(history.columns).agg(F.sum("n").alias("n"))
    return balance.where("n <> 0").select(*history.columns, (F.col("n") > 0).alias("is_new"))


def rsvp_status_transitions(event_rsvps: DataFrame) -> DataFrame:
    """Counts of moves between consecutive versions, NULL being a status of its own."""
    moves = _changes(event_rsvps).where(F.col("rn") > 1)
    return moves.groupBy(F.col("prev_status").alias("from_status"),
                         F.col("rsvp_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n_transitions"))


def current_rsvp_status(event_rsvps: DataFrame) -> DataFrame:
    """Latest answer per (event, member) and the number of answers given.

    A plain aggregate (``max_by`` on response time, then id), so it combines
    partially on the map side.
    """
    order = F.struct("responded_at", "event_rsvp_id")
    latest = F.max_by(F.struct("rsvp_status", "responded_at"), order)
    agg = event_rsvps.groupBy(*PAIR).agg(latest.alias("l"), F.count(F.lit(1)).alias("n_answers"))
    return agg.select(*PAIR, F.col("l.rsvp_status").alias("rsvp_status"),
                      F.col("l.responded_at").alias("responded_at"), "n_answers")


def historical_signup_rate(history: DataFrame) -> DataFrame:
    """Sign-up rate per event at the end of each UTC date on which a version starts.

    ``history`` is the output of :func:`rsvp_history_scd2`. Each member adds
    +1 respondent on its first date and +1/-1 accepted whenever its end-of-day
    status enters or leaves 1; the deltas are summed per (event, date) and
    accumulated over dates.
    """
    day_end = history.groupBy(*PAIR, utc_date("valid_from").alias("event_date")).agg(
        F.max_by("rsvp_status", F.struct("valid_from", "event_rsvp_id")).alias("status"))
    w = Window.partitionBy(*PAIR).orderBy("event_date")
    accepted = F.coalesce((F.col("status") == 1).cast("int"), F.lit(0))
    prev_accepted = F.coalesce(F.lag(accepted).over(w), F.lit(0))
    first = F.lag("event_date").over(w).isNull().cast("int")
    deltas = day_end.select("event_id", "event_date", (accepted - prev_accepted).alias("d_acc"),
                            first.alias("d_resp"))
    per_day = deltas.groupBy("event_id", "event_date").agg(
        F.sum("d_acc").alias("d_acc"), F.sum("d_resp").alias("d_resp"))
    we = Window.partitionBy("event_id").orderBy("event_date")
    out = per_day.select(
        "event_id", "event_date",
        F.sum("d_acc").over(we).cast("long").alias("n_accepted"),
        F.sum("d_resp").over(we).cast("long").alias("n_respondents"),
    )
    return out.withColumn("signup_rate", (F.col("n_accepted") / F.col("n_respondents")).cast("double"))


RSVP_HISTORY_SCD2_SQL = """
WITH o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id, member_id ORDER BY responded_at NULLS FIRST, event_rsvp_id) AS rn,
         LAG(rsvp_status) OVER (PARTITION BY event_id, member_id ORDER BY responded_at NULLS FIRST, event_rsvp_id) AS prev
  FROM event_rsvps
), v AS (
  SELECT event_rsvp_id, event_id, member_id, rsvp_status, responded_at AS valid_from
  FROM o WHERE rn = 1 OR rsvp_status IS DISTINCT FROM prev
)
SELECT event_rsvp_id, event_id, member_id, rsvp_status, valid_from,
       LEAD(valid_from) OVER (PARTITION BY event_id, member_id ORDER BY valid_from NULLS FIRST, event_rsvp_id) AS valid_to,
       LEAD(valid_from) OVER (PARTITION BY event_id, member_id ORDER BY valid_from NULLS FIRST, event_rsvp_id) IS NULL AS is_current
FROM v
"""

RSVP_STATUS_TRANSITIONS_SQL = """
WITH o AS (
  SELECT rsvp_status,
         ROW_NUMBER() OVER (PARTITION BY event_id, member_id ORDER BY responded_at, event_rsvp_id) AS rn,
         LAG(rsvp_status) OVER (PARTITION BY event_id, member_id ORDER BY responded_at, event_rsvp_id) AS prev
  FROM event_rsvps
)
SELECT prev AS from_status, rsvp_status AS to_status, COUNT(*) AS n_transitions
FROM o WHERE rn > 1 AND rsvp_status IS DISTINCT FROM prev GROUP BY 1, 2
"""

CURRENT_RSVP_STATUS_SQL = """
SELECT event_id, member_id, rsvp_status, responded_at, n_answers FROM (
  SELECT event_id, member_id, rsvp_status, responded_at,
         COUNT(*) OVER (PARTITION BY event_id, member_id) AS n_answers,
         ROW_NUMBER() OVER (PARTITION BY event_id, member_id ORDER BY responded_at DESC, event_rsvp_id DESC) AS rk
  FROM event_rsvps) x WHERE rk = 1
"""

HISTORICAL_SIGNUP_RATE_SQL = f"""
WITH v AS ({RSVP_HISTORY_SCD2_SQL}),
d AS (SELECT DISTINCT event_id, CAST(timezone('UTC', valid_from) AS DATE) AS event_date FROM v),
l AS (
  SELECT d.event_id, d.event_date, v.member_id, v.rsvp_status,
         ROW_NUMBER() OVER (PARTITION BY d.event_id, d.event_date, v.member_id
                            ORDER BY v.valid_from DESC, v.event_rsvp_id DESC) AS rk
  FROM d JOIN v ON v.event_id = d.event_id AND CAST(timezone('UTC', v.valid_from) AS DATE) <= d.event_date
)
SELECT event_id, event_date,
       COUNT(*) FILTER (WHERE rsvp_status = 1) AS n_accepted,
       COUNT(*) AS n_respondents,
       CAST(COUNT(*) FILTER (WHERE rsvp_status = 1) AS DOUBLE) / COUNT(*) AS signup_rate
FROM l WHERE rk = 1 GROUP BY 1, 2
"""
