"""Members who still owe an answer to an event that starts soon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.gold import STATUS_ACCEPTED, STATUS_DECLINED
from turnout.operators.history import CURRENT_RSVP_STATUS_SQL


def unanswered_invitations(team_events: DataFrame, memberships: DataFrame, event_rsvps: DataFrame,
                           as_of: dt.datetime, days: int) -> DataFrame:
    """A row per event that starts within ``days`` from ``as_of`` and member who has neither accepted nor declined it.

    Asked are the members of the event's team and all other members who have a row for the event. Their latest row counts.
    Invitations and answers meet in one aggregation that combines before it shuffles, so repeated answers stay cheap.
    """
    coming = team_events.where((F.col("event_start") >= F.lit(as_of)) & (
        F.col("event_start") < F.lit(as_of + dt.timedelta(days=days)))).select("event_id", "team_id", "event_start")
    members = memberships.select(F.col("membership_id").alias("member_id"), F.col("group_id").alias("team_id"))
    given = event_rsvps.join(coming, "event_id", "left_semi").join(members, "member_id", "left_semi").select(
        "event_id", "member_id", F.struct("responded_at", "event_rsvp_id", "rsvp_status").alias("answer"))
    asked = coming.join(members, "team_id").select(
        "event_id", "member_id", F.lit(None).cast(given.schema["answer"].dataType).alias("answer"))
    latest = asked.unionByName(given).groupBy("event_id", "member_id").agg(
        F.max("answer").alias("answer"), F.count("answer").alias("n_answers"))
    owing = latest.where(~F.coalesce(F.col("answer.rsvp_status").isin(STATUS_ACCEPTED, STATUS_DECLINED), F.lit(False)))
    return owing.join(coming, "event_id").select(
        "event_id", "member_id", "team_id", "event_start", F.col("answer.rsvp_status").alias("rsvp_status"), "n_answers")


UNANSWERED_INVITATIONS_SQL_TEMPLATE = f"""
WITH coming AS (SELECT * FROM team_events WHERE event_start >= TIMESTAMPTZ '{{as_of}}'
                AND event_start < TIMESTAMPTZ '{{as_of}}' + INTERVAL {{days}} DAY),
asked AS (SELECT event_id, membership_id AS member_id FROM coming JOIN memberships ON group_id = team_id
          UNION SELECT event_id, member_id FROM event_rsvps
          WHERE event_id IN (SELECT event_id FROM coming) AND member_id IN (SELECT membership_id FROM memberships))
SELECT event_id, member_id, team_id, event_start, rsvp_status, COALESCE(n_answers, 0) AS n_answers
FROM asked JOIN coming USING (event_id) LEFT JOIN ({CURRENT_RSVP_STATUS_SQL}) latest USING (event_id, member_id)
WHERE rsvp_status IS NULL OR rsvp_status NOT IN (1, 2)
"""
