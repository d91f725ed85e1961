"""Approximate queries against exact DuckDB answers within their allowed error."""

from __future__ import annotations

from collections import Counter, defaultdict

from turnout.operators import activity, approximate
from turnout.plans import approx_jobs

EXACT_COUNTRY_MONTH_SQL = f"""
SELECT country_code, response_month, COUNT(DISTINCT member_id) FROM ({activity.DENORMALISED_RSVP_FACTS_SQL}) f
GROUP BY 1, 2
"""

LEAD_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', r.responded_at)) AS DATE) AS m,
       (epoch_us(e.event_start) - epoch_us(r.responded_at)) / 3600000000.0 AS lead
FROM event_rsvps r JOIN team_events e ON r.event_id = e.event_id
"""

ACCEPTED_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', responded_at)) AS DATE) AS m, event_id, COUNT(*)
FROM event_rsvps WHERE rsvp_status = 1 GROUP BY 1, 2
"""


def _within(got: dict, want: dict, rel: float):
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= rel * exact, (k, got[k], exact)


def test_weekly_active_members(spark, root, duck):
    got = {(r[0], r[1]): r[2] for r in approx_jobs.approx_weekly_active_members(spark, root).collect()}
    want = {(r[0], r[1]): r[2] for r in duck.sql(approximate.APPROX_WEEKLY_EXACT_SQL).fetchall()}
    _within(got, want, 0.05)


def test_country_month_members_and_merged_totals(spark, root, duck):
    got = {(r[0], r[1]): r[2] for r in approx_jobs.approx_country_month_members(spark, root).collect()}
    want = {(r[0], r[1]): r[2] for r in duck.sql(EXACT_COUNTRY_MONTH_SQL).fetchall()}
    _within(got, want, 0.05)
    facts = spark.read.parquet(f"{root}/event_rsvps.parquet")
    sk = approximate.member_sketches(facts.withColumn("m", approximate.utc_month_start("responded_at")), ["m"])
    merged = approximate.sketch_estimates(approximate.merge_sketches(sk.withColumn("all", approximate.F.lit(1)),
                                                                     ["all"]), ["all"]).first()["n_members"]
    exact = duck.sql("SELECT COUNT(DISTINCT member_id) FROM event_rsvps").fetchall()[0][0]
    assert abs(merged - exact) <= 0.05 * exact


def test_lead_time_quantiles_rank_error(spark, root, duck):
    by_month = defaultdict(list)
    for m, lead in duck.sql(LEAD_SQL).fetchall():
        by_month[m].append(lead)
    rows = approx_jobs.response_lead_time_quantiles(spark, root).collect()
    assert {r.response_month for r in rows} == set(by_month)
    for r in rows:
        values = sorted(by_month[r.response_month])
        n = len(values)
        assert r.n_rsvps == n
        for q, got in zip(approximate.QUANTILES, (r.p50_hours, r.p90_hours, r.p99_hours)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks, (r.response_month, q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_events_by_acceptance(spark, root, duck):
    exact = defaultdict(dict)
    for m, e, n in duck.sql(ACCEPTED_SQL).fetchall():
        exact[m][e] = n
    got = defaultdict(dict)
    for r in approx_jobs.approx_top_events_by_acceptance(spark, root).collect():
        got[r.response_month][r.event_id] = r.n_accepted
    assert set(got) == set(exact)
    for m, counts in exact.items():
        total = sum(counts.values())
        assert len(got[m]) <= approximate.TOP_EVENTS
        for e, n in counts.items():
            if n > 0.01 * total and len([x for x in counts.values() if x > 0.01 * total]) <= 20:
                assert e in got[m]
        for e, n in got[m].items():
            assert counts[e] <= n <= counts[e] + 0.01 * total


def test_sample_by_event_is_stratified_and_reproducible(spark, root, duck):
    a = approx_jobs.rsvp_sample_by_event(spark, root, 0.1, 5).collect()
    b = approx_jobs.rsvp_sample_by_event(spark, root, 0.1, 5).collect()
    c = approx_jobs.rsvp_sample_by_event(spark, root, 0.1, 6).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    sizes = Counter(r[0] for r in duck.sql("SELECT event_id FROM event_rsvps").fetchall())
    kept = Counter(r.event_id for r in a)
    assert set(kept) == set(sizes)
    for e, n in sizes.items():
        assert kept[e] >= 1 and abs(kept[e] - 0.1 * n) <= 1
    full = {r[0]: tuple(r) for r in spark.read.parquet(f"{root}/event_rsvps.parquet").collect()}
    assert all(full[r.event_rsvp_id] == tuple(r) for r in a)
