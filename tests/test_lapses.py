"""The lapse forecast against what happened, and against giving everyone the true share."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from comparing import data_dir
from turnout.operators import lapses
from turnout.plans import layer_jobs, model_jobs

ANSWERED = "rsvp_status IN (1, 2) AND responded_at >= TIMESTAMPTZ '{}' AND responded_at < TIMESTAMPTZ '{}'"


def test_forecast_beats_the_true_share(spark):
    root, cutoff = data_dir("sf0.1"), model_jobs.DEFAULT_CUTOFF
    con = duckdb.connect()
    before, after = (ANSWERED.format(start.isoformat(), (start + lapses.PERIOD).isoformat()) for start in (cutoff - lapses.PERIOD, cutoff))
    lapsed = dict(con.sql(f"""
        SELECT membership_id, membership_id NOT IN (SELECT member_id FROM '{root}/event_rsvps.parquet' WHERE {after})
        FROM '{root}/memberships.parquet' WHERE joined_at < TIMESTAMPTZ '{cutoff.isoformat()}'
        AND membership_id IN (SELECT member_id FROM '{root}/event_rsvps.parquet' WHERE {before})""").fetchall())
    found = dict(map(tuple, model_jobs.member_lapse_forecast(spark, root).collect()))
    assert set(found) == set(lapsed) and len(found) >= 1000 and all(0 <= p <= 1 for p in found.values())

    def loss(chance) -> float:
        kept = {m: min(max(chance(m), 0.001), 0.999) for m in lapsed}
        return -sum(math.log(kept[m] if gone else 1 - kept[m]) for m, gone in lapsed.items()) / len(lapsed)

    share = sum(lapsed.values()) / len(lapsed)
    assert loss(found.get) < 0.97 * loss(lambda _: share), (loss(found.get), loss(lambda _: share))


@pytest.mark.parametrize("past, chance", [([], 0.5), ([100], 0.0), ([200, 400], 1.0)])
def test_one_sided_pasts_give_their_share(spark, past, chance):
    """One made-up member who answered yesterday and some days before that."""
    now = dt.datetime(2026, 1, 1)
    members = spark.createDataFrame([("m", "t", now - dt.timedelta(days=900)), ("new", "t", now)],
                                    "membership_id string, group_id string, joined_at timestamp")
    events = spark.createDataFrame([], "event_id string, team_id string, event_start timestamp, created_at timestamp")
    days = [(1, 1), (-1, 1), (20, 0), *[(d, 2) for d in past]]
    answers = spark.createDataFrame([("m", s, now - dt.timedelta(days=d)) for d, s in days] + [("new", 1, now)],
                                    "member_id string, rsvp_status int, responded_at timestamp")
    found = lapses.forecast_lapses(members, events, answers, now, lambda _, df: df, lambda model: model)
    assert list(map(tuple, found.members.collect())) == [("m", chance)] and found.validation_loss is None


def test_forecast_in_a_session_that_has_observed_a_write(spark, root):
    """Observed metrics put an object into the session that cannot be sent to tasks; neither model may need it."""
    assert layer_jobs.bronze_snapshot(spark, root).count() == 4
    assert model_jobs.member_lapse_forecast(spark, root).count() > 0
