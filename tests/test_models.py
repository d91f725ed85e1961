"""Graph components, acceptance model, segments and forecast."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from turnout.operators import graph, models
from turnout.plans import gold_jobs, layer_jobs, model_jobs
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir


def _components_python(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_chains_stars_and_isolated_nodes(spark):
    # A long chain (diameter 60), a star, a cycle and isolated nodes, with made-up ids.
    nodes = [f"n{i:03d}" for i in range(130)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(60)]
    edges += [(nodes[70], nodes[j]) for j in range(71, 90)]
    edges += [(nodes[95], nodes[96]), (nodes[96], nodes[97]), (nodes[97], nodes[95])]
    store = TableStore(spark, new_run_dir(spark, "cc-test"))

    def persist(name, df):
        store.write(name, df)
        return store.read(name)

    e = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in edges], "u string, v string")
    comps = graph.connected_components(e, persist)
    teams = spark.createDataFrame([(n,) for n in nodes], "team_id string")
    got = {r.team_id: (r.component_id, r.component_size) for r in graph.team_components(teams, comps).collect()}
    assert got == _components_python(nodes, edges)


def test_acceptance_model_beats_base_rate(spark, root, duck):
    scored = {(r.event_id, r.member_id): r.p_accept for r in model_jobs.member_acceptance_model(spark, root).collect()}
    cutoff = model_jobs.DEFAULT_CUTOFF.isoformat()
    labels = {(e, m): s for e, m, s in duck.sql(f"""
        SELECT event_id, member_id, arg_max(rsvp_status, (responded_at, event_rsvp_id)) = 1
        FROM event_rsvps GROUP BY 1, 2 HAVING MIN(responded_at) >= TIMESTAMPTZ '{cutoff}'""").fetchall()}
    base = duck.sql(f"""
        WITH p AS (SELECT event_id, member_id, arg_max(rsvp_status, (responded_at, event_rsvp_id)) = 1 AS a
                   FROM event_rsvps WHERE responded_at < TIMESTAMPTZ '{cutoff}' GROUP BY 1, 2)
        SELECT AVG(CASE WHEN a THEN 1.0 ELSE 0.0 END) FROM p""").fetchall()[0][0]
    assert set(scored) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in scored.values())

    def loss(p, y):
        p = min(max(p, 0.001), 0.999)
        return -(math.log(p) if y else math.log(1 - p))

    model_loss = sum(loss(scored[k], y) for k, y in labels.items()) / len(labels)
    base_loss = sum(loss(base, y) for y in labels.values()) / len(labels)
    assert model_loss <= 0.97 * base_loss, (model_loss, base_loss)


def test_segments_cover_every_active_member_and_are_reproducible(spark, root):
    weekly = gold_jobs.weekly_activity_stats(spark, root)
    a = {r.member_id: r.segment for r in models.member_segments(weekly).collect()}
    b = {r.member_id: r.segment for r in models.member_segments(weekly).collect()}
    assert a == b
    assert set(a) == {r[0] for r in weekly.select("member_id").distinct().collect()}
    assert set(a.values()) <= set(range(models.SEGMENTS)) and len(set(a.values())) > 1


def test_forecast_matches_weighted_mean(spark, root):
    as_of = dt.date(2026, 4, 1)
    got = model_jobs.weekly_event_forecast(spark, root, as_of).collect()
    start = models.first_forecast_monday(as_of)
    decay = 0.5 ** (1 / models.HALF_LIFE_WEEKS)
    sums, oldest = defaultdict(float), 1
    for r in spark.read.parquet(f"{root}/team_events.parquet").collect():
        d = r.event_start.astimezone(dt.timezone.utc).date()
        monday = d - dt.timedelta(days=d.weekday())
        age = (start - monday).days // 7
        if age >= 1:
            sums[r.team_id] += decay ** (age - 1)
            oldest = max(oldest, age)
    norm = sum(decay ** a for a in range(oldest))
    teams = {r[0] for r in spark.read.parquet(f"{root}/teams.parquet").select("team_id").collect()}
    assert len(got) == len(teams) * models.FORECAST_WEEKS
    for r in got:
        assert abs(r.n_events_forecast - round(sums[r.team_id] / norm, 6)) < 1e-6
        assert r.week_start == start + dt.timedelta(weeks=r.horizon - 1)


def test_acceptance_model_scores_in_a_session_that_has_observed_a_write(spark, root):
    """Observed metrics put an object into the session that cannot be sent to tasks; scoring must not need it."""
    assert layer_jobs.bronze_snapshot(spark, root).count() == 4
    assert model_jobs.member_acceptance_model(spark, root).count() > 0


def test_acceptance_model_scores_without_grouping_the_answers_again(spark, root):
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("event_rsvps", "memberships", "team_events")}
    run = new_run_dir(spark, "acceptance-test")
    scored = models.fit_acceptance_model(*t.values(), model_jobs.DEFAULT_CUTOFF, model_jobs.stored(TableStore(spark, run)), model_jobs.saved(run))[2]
    assert scored.inputFiles() and not set(scored.inputFiles()) & set(t["event_rsvps"].inputFiles())
