"""Privacy operations: surrogate keys, pseudonyms, erasure, retention, precision."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pyspark.sql import Window
from pyspark.sql import functions as F

from comparing import assert_same, rows_of
from turnout.operators import privacy
from turnout.operators.ranking import bucketed_rank, hash64
from turnout.plans import privacy_jobs
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir
from turnout.sources.tables import SOURCE_TABLES, read_tables


def test_bucketed_rank_equals_row_number(spark):
    # One hot group and a few small ones; a tiny target forces many buckets.
    rows = [("hot", f"id{i:04d}") for i in range(3000)] + [("cold", f"c{i}") for i in range(5)] + [("one", "x")]
    df = spark.createDataFrame(rows, "g string, k string").withColumn("h", hash64("k"))
    got = bucketed_rank(df, ["g"], "h", "k", target=64).select("g", "k", "rank", "group_size")
    w = Window.partitionBy("g").orderBy("h", "k")
    want = df.select("g", "k", F.row_number().over(w).cast("long").alias("rank"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("group_size"))
    assert rows_of(got) == rows_of(want)


def test_surrogates_are_stable_and_new_ids_get_fresh_values(spark, root):
    tables = read_tables(spark, root, SOURCE_TABLES)
    store = TableStore(spark, new_run_dir(spark, "keys-test"))
    first = {r[:2]: r[2] for r in privacy_jobs.update_surrogate_keys(spark, tables, store).collect()}
    ids = {r[:2] for r in privacy.natural_ids(tables).collect()}
    assert set(first) == ids
    for entity in privacy.ENTITIES:
        values = [v for (e, _), v in first.items() if e == entity]
        assert len(values) == len(set(values)) and min(values) >= 1
        # Not in the order of the natural ids.
        ordered = [first[(e, n)] for (e, n) in sorted(k for k in first if k[0] == entity)]
        assert ordered != sorted(ordered)
    again = {r[:2]: r[2] for r in privacy_jobs.update_surrogate_keys(spark, tables, store).collect()}
    assert again == first
    # New ids arrive; one old id leaves the mapping (as after an erasure).
    extra = spark.createDataFrame([("team-new-1",), ("team-new-2",)], "team_id string")
    grown = dict(tables)
    grown["teams"] = tables["teams"].select("team_id").unionByName(extra)
    top_team = max((v, n) for (e, n), v in first.items() if e == "team")
    store.write(privacy_jobs.MAPPING, store.read(privacy_jobs.MAPPING).where(
        ~((F.col("entity") == "team") & (F.col("natural_id") == top_team[1]))))
    third = {r[:2]: r[2] for r in privacy_jobs.update_surrogate_keys(spark, grown, store).collect()}
    for key, value in first.items():
        if key != ("team", top_team[1]):
            assert third[key] == value
    new_values = [third[("team", "team-new-1")], third[("team", "team-new-2")]]
    assert min(new_values) > top_team[0]


def test_keyed_token_is_hmac_sha256(spark):
    # Made-up ids for the test, including an empty one and non-ASCII text.
    ids = ["a", "b", "a", "", "ñandú-42", None]
    df = spark.createDataFrame([(i,) for i in ids], "member_id string")
    got = [r[0] for r in df.select(privacy.keyed_token("member_id", "s3cret")).collect()]
    want = [None if i is None else hmac.new(b"s3cret", i.encode(), hashlib.sha256).hexdigest() for i in ids]
    assert got == want
    other = [r[0] for r in df.select(privacy.keyed_token("member_id", "other")).collect()]
    assert all(a != b for a, b in zip(got, other) if a is not None)
    long_key = "k" * 100
    got_long = df.select(privacy.keyed_token("member_id", long_key)).first()[0]
    assert got_long == hmac.new(long_key.encode(), b"a", hashlib.sha256).hexdigest()


def test_pseudonymised_rsvps_keep_rows_and_drop_member_ids(spark, root, duck):
    facts = privacy_jobs.pseudonymised_rsvps(spark, root, secret="test-secret")
    assert "member_id" not in facts.columns
    got = {r.event_rsvp_id: r.member_token for r in facts.collect()}
    src = duck.sql("SELECT event_rsvp_id, member_id FROM event_rsvps").fetchall()
    assert len(got) == len(src)
    token_of = {}
    for rid, mid in src:
        tok = got[rid]
        assert mid not in tok
        assert token_of.setdefault(mid, tok) == tok
    assert len(set(token_of.values())) == len(token_of)


def test_erasure_matches_sql_and_is_idempotent(spark, root, duck):
    assert_same(privacy_jobs.erase_subjects(spark, root), duck, privacy.ERASE_SUBJECTS_SQL)
    run = new_run_dir(spark, "erase-test")
    bronze, silver = TableStore(spark, f"{run}/bronze"), TableStore(spark, f"{run}/silver")
    tables = read_tables(spark, root, SOURCE_TABLES)
    for name in SOURCE_TABLES:
        bronze.write(name, tables[name])
    requests = spark.read.parquet(f"{root}/erasure_requests.parquet")
    privacy_jobs.erase(spark, requests, bronze, silver)
    second = privacy_jobs.erase(spark, requests, bronze, silver)
    assert all(n_erased == 0 for _, _, n_erased, _ in second)
    assert all(not bronze.superseded(name) for name in SOURCE_TABLES)


def test_erasure_reads_stored_rows_once_and_shuffles_no_answers(spark, monkeypatch):
    """Made-up tables: NULL and repeated ids, an answer that two erased ids concern, and a table without rows."""
    when = dt.datetime(2024, 5, 1)
    rows = {"teams": ([("t1",), ("t2",), ("t2",), (None,)], "team_id string"),
            "memberships": ([("m1", "t1"), ("m1", "t2"), ("m2", "t2"), ("m3", None), (None, "t2")] + [
                (f"x{i}", "t1") for i in range(3000)], "membership_id string, group_id string"),
            "team_events": ([], "event_id string, team_id string"),
            "event_rsvps": ([("r1", "e1", "m1"), ("r1", "e1", "m1"), ("r2", "e1", None), ("r3", None, "m3"), ("r4", "e2", "m2")],
                            "event_rsvp_id string, event_id string, member_id string")}
    requests = spark.createDataFrame([("member", " M3 "), ("member", "m3"), ("team", "T2"), ("team", None), ("member", "nobody")],
                                     "subject_kind string, subject_id string")
    want = {"teams": (4, 2), "memberships": (3005, 4), "team_events": (0, 0), "event_rsvps": (5, 4)}
    plans, run = [], new_run_dir(spark, "erase-once")
    write = TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, df, **kw: (
        plans.append((name, df._jdf.queryExecution().executedPlan().toString())), write(self, name, df, **kw))[1])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in ("5000", "-1"):  # less than the memberships' file; no broadcast at all
            bronze = TableStore(spark, f"{run}/{threshold}")
            for name, (values, schema) in rows.items():
                bronze.write(name, spark.createDataFrame([(*v, when) for v in values], f"{schema}, at timestamp"))
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            plans.clear()
            report = privacy_jobs.erase(spark, requests, bronze, TableStore(spark, f"{run}/silver"))
            assert {name: (n, gone) for name, n, gone, _ in report} == want
            assert all(n_after == bronze.read(name).count() for name, _, _, n_after in report)
            assert [r.event_rsvp_id for r in bronze.read("event_rsvps").collect()] == ["r2"]
            if threshold != "-1":
                above_answers = dict(plans)["event_rsvps"].partition("FileScan")[0]
                assert above_answers.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in above_answers
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_retention_matches_sql_and_rerun_changes_nothing(spark, root, duck):
    sql = privacy.RETENTION_SQL_TEMPLATE.format(as_of=privacy_jobs.DEFAULT_RETENTION_AS_OF.isoformat(), days=730)
    first = privacy_jobs.retention_purge(spark, root)
    assert_same(first, duck, sql)
    store = TableStore(spark, new_run_dir(spark, "retention-test"))
    store.write("event_rsvps", first)
    again = privacy_jobs.purge(store, "event_rsvps", privacy_jobs.DEFAULT_RETENTION_AS_OF, 730)
    assert rows_of(again) == rows_of(first)
    assert not store.superseded("event_rsvps")


def test_precision_reduction_units(spark, root, duck):
    for unit in privacy.PRECISION_UNITS:
        got = privacy_jobs.precision_reduction(spark, root, "event_rsvps", {"responded_at": unit})
        assert_same(got, duck, privacy.PRECISION_REDUCTION_SQL_TEMPLATE.format(unit=unit))
    # Zone-less column and NULLs.
    df = spark.createDataFrame([(dt.datetime(2024, 7, 9, 13, 45, 12),), (None,)], "t timestamp_ntz")
    out = privacy.reduce_precision(df, {"t": "year"})
    assert out.schema["t"].dataType.typeName() == "timestamp_ntz"
    assert [r.t for r in out.collect()] == [dt.datetime(2024, 1, 1), None]
