"""Bronze, silver and the full refresh: contents, outcomes, reruns and failing sources."""

from __future__ import annotations

from comparing import assert_same
from pyspark.sql import functions as F
from turnout.plans import gold_jobs, layer_jobs, layers
from turnout.plans.storage import TableStore
from turnout.sources.tables import SOURCE_TABLES, read_tables

SILVER_SQL = {
    "silver_teams": "SELECT team_id, group_activity, country_code, date_trunc('minute', created_at) FROM teams",
    "silver_memberships": "SELECT membership_id, group_id, role_title, date_trunc('minute', timezone('UTC', joined_at)) "
                          "FROM memberships",
    "silver_events": "SELECT event_id, team_id, date_trunc('minute', timezone('UTC', event_start)), "
                     "date_trunc('minute', timezone('UTC', event_end)), date_trunc('minute', timezone('UTC', created_at)) "
                     "FROM team_events",
    "silver_event_rsvps": "SELECT event_rsvp_id, event_id, member_id, rsvp_status, "
                          "date_trunc('minute', timezone('UTC', responded_at)) FROM event_rsvps",
}


def test_silver_tables_match_their_statements(spark, root, duck):
    for name, sql in SILVER_SQL.items():
        assert_same(getattr(layer_jobs, name)(spark, root), duck, sql)


def test_bronze_counts_every_table(spark, root, duck):
    assert_same(layer_jobs.bronze_snapshot(spark, root), duck, " UNION ALL ".join(
        f"SELECT '{t}', COUNT(*) FROM {t}" for t in SOURCE_TABLES))


def test_rsvp_summary_is_the_first_hundred_rows(spark, root):
    rows = [tuple(r)[:2] for r in gold_jobs.rsvp_summary(spark, root).collect()]
    full = sorted((r.event_id, r.event_date) for r in gold_jobs.daily_rsvp_stats(spark, root).select(
        "event_id", "event_date").collect())[:100]
    assert [(event, day) for day, event in rows] == full


def test_refresh_builds_all_objects_again_and_again(spark, root, tmp_path):
    sources = read_tables(spark, root, SOURCE_TABLES)
    first = layers.full_refresh(spark, sources, str(tmp_path))
    again = layers.full_refresh(spark, sources, str(tmp_path))
    assert len(first) == 14 and all(o.succeeded for o in first)
    assert [(o.object_name, o.n_rows) for o in first] == [(o.object_name, o.n_rows) for o in again]


def test_a_failing_source_stops_only_what_depends_on_it(spark, root, tmp_path):
    sources = read_tables(spark, root, SOURCE_TABLES)
    sources["team_events"] = sources["team_events"].selectExpr("*", "raise_error('made up for the test') AS broken")
    outcomes = {(o.layer, o.object_name): o for o in layers.full_refresh(spark, sources, str(tmp_path))}
    failed = {key for key, o in outcomes.items() if not o.succeeded}
    assert failed == {("bronze", "team_events"), ("silver", "events"), ("gold", "event_stats")}
    assert "skipped" in outcomes["gold", "event_stats"].error
    store = TableStore(spark, str(tmp_path / "runs"))
    layers.store_outcomes(spark, list(outcomes.values()), store)
    errors = {(r.layer, r.object_name) for r in store.read("outcomes").where("error IS NOT NULL").collect()}
    assert errors == failed


def test_head_counts_expand_in_all_partitions(spark, root):
    """Small changes make many rows, so merging their partitions by size would leave cores idle."""
    for stats in (gold_jobs.membership_stats(spark, root), gold_jobs.team_composition_stats(spark, root)):
        found = stats.select(F.spark_partition_id().alias("part")).distinct().count()
        assert found == int(spark.conf.get("spark.sql.shuffle.partitions"))
