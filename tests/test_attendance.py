"""The attendance forecast against what happened, and against adding a constant."""

from __future__ import annotations

import datetime as dt
import math

from comparing import data_dir
from turnout.operators import attendance, history
from turnout.plans import activity_jobs, model_jobs
from turnout.sources.tables import read_table

WEEK = dt.timedelta(days=7)


def test_forecast_beats_adding_a_constant(spark):
    root = data_dir("sf0.1")
    rows = {r.event_id: r for r in model_jobs.event_attendance_forecast(spark, root).collect()}
    final = {r.event_id: r.n_accepted for r in activity_jobs.event_attendance_funnel(spark, root).collect()}
    cutoff = model_jobs.DEFAULT_CUTOFF
    events = read_table(spark, root, "team_events").select("event_id", "event_start")
    answers = read_table(spark, root, "event_rsvps")
    early = history.current_rsvp_status(answers.join(events, "event_id").where(
        "responded_at < event_start - INTERVAL 7 DAY").select(answers.columns)).where("rsvp_status = 1").groupBy("event_id").count()
    known = history.current_rsvp_status(answers.where(answers.responded_at < cutoff)).where("rsvp_status = 1").groupBy("event_id").count()
    early, known = (dict(map(tuple, df.collect())) for df in (early, known))
    last = answers.agg({"responded_at": "max"}).first()[0]
    starts = dict(map(tuple, events.collect()))
    edge = cutoff.replace(tzinfo=None)
    assert set(rows) == {e for e, s in starts.items() if s >= edge}
    assert all(r.n_so_far == early.get(e, 0) and r.n_expected >= 0 and math.isfinite(r.n_expected) for e, r in rows.items())

    past = [e for e, s in starts.items() if s < edge]
    constant = sum(known.get(e, 0) - early.get(e, 0) for e in past) / len(past)
    over = [e for e in rows if starts[e] < last]
    assert len(over) >= 1000
    error = {name: math.sqrt(sum((final[e] - guess(rows[e])) ** 2 for e in over) / len(over)) for name, guess in {
        "model": lambda r: r.n_expected, "constant": lambda r: r.n_so_far + constant}.items()}
    assert error["model"] < 0.97 * error["constant"], error


def test_without_past_events_the_answers_so_far_stand(spark):
    """One made-up event with two early acceptances, one of them withdrawn."""
    start = dt.datetime(2030, 1, 1)
    events = spark.createDataFrame([("e", "t", start, start, start - 4 * WEEK), ("f", "t", start, start, start)],
                                   "event_id string, team_id string, event_start timestamp, event_end timestamp, created_at timestamp")
    answers = spark.createDataFrame(
        [("1", "e", "a", 1, start - 3 * WEEK), ("2", "e", "b", 1, start - 3 * WEEK), ("3", "e", "b", 2, start - 2 * WEEK),
         ("4", "e", "c", 1, start - WEEK)],
        "event_rsvp_id string, event_id string, member_id string, rsvp_status int, responded_at timestamp")
    found = attendance.forecast_attendance(events, answers, dt.datetime(2029, 1, 1), lambda _, df: df, lambda m: m)
    assert sorted(map(tuple, found.events.collect())) == [("e", 1, 1.0), ("f", 0, 0.0)] and found.validation_error is None
