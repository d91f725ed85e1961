"""Silver layer: consistent names, and every timestamp as UTC wall time in whole minutes.

Each builder keeps every input row (no filtering, no de-duplication), so a
silver table always has the row count of its bronze table. The builders are
narrow projections: no shuffle, and each runs inside one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.time import ntz_minute, utc_minute


def silver_teams(teams: DataFrame) -> DataFrame:
    """Teams with ``created_at`` (zone-less) truncated down to the minute."""
    return teams.select(
        "team_id", "group_activity", "country_code",
        ntz_minute("created_at").alias("created_at"),
    )


def silver_memberships(memberships: DataFrame) -> DataFrame:
    """Memberships renamed to member/team ids; ``joined_at`` in UTC minutes."""
    return memberships.select(
        F.col("membership_id").alias("member_id"),
        F.col("group_id").alias("team_id"),
        "role_title",
        utc_minute("joined_at").alias("joined_at"),
    )


def silver_events(team_events: DataFrame) -> DataFrame:
    """Events with start, end and creation time in UTC minutes."""
    return team_events.select(
        "event_id", "team_id",
        utc_minute("event_start").alias("event_start"),
        utc_minute("event_end").alias("event_end"),
        utc_minute("created_at").alias("created_at"),
    )


def silver_event_rsvps(event_rsvps: DataFrame) -> DataFrame:
    """RSVPs with ``responded_at`` in UTC minutes; repeated answers stay separate rows."""
    return event_rsvps.select(
        "event_rsvp_id", "event_id", "member_id", "rsvp_status",
        utc_minute("responded_at").alias("responded_at"),
    )
