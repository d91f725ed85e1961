"""Approximate distinct counts, quantiles, top events and stratified samples as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import activity, approximate
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import read_table

SKETCH_GROUPS = ["country_code", "response_month"]
DEFAULT_SAMPLE_FRACTION = 0.1
DEFAULT_SAMPLE_SEED = 17


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def approx_weekly_active_members(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_weekly_active_members(_read(spark, root, "event_rsvps"))


def store_country_month_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store one mergeable member sketch per (country, month) and return the stored table."""
    facts = activity.denormalised_rsvp_facts(_read(spark, root, "event_rsvps"), _read(spark, root, "team_events"),
                                             _read(spark, root, "teams"))
    store = TableStore(spark, new_run_dir(spark, "sketches"))
    store.write("member_sketches", approximate.member_sketches(facts, SKETCH_GROUPS))
    return store.read("member_sketches")


def approx_country_month_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct members per (country, month), estimated from the stored sketches."""
    return approximate.sketch_estimates(store_country_month_sketches(spark, root), SKETCH_GROUPS)


def country_month_totals_from_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct members per month over all countries, merged from the stored sketches alone."""
    stored = store_country_month_sketches(spark, root)
    return approximate.sketch_estimates(approximate.merge_sketches(stored, ["response_month"]), ["response_month"])


def response_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.response_lead_time_quantiles(_read(spark, root, "event_rsvps"),
                                                    _read(spark, root, "team_events"))


def approx_top_events_by_acceptance(spark: SparkSession, root: str) -> DataFrame:
    return approximate.top_events_by_acceptance(_read(spark, root, "event_rsvps"))


def rsvp_sample_by_event(spark: SparkSession, root: str, fraction: float = DEFAULT_SAMPLE_FRACTION,
                         seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    return approximate.sample_by_event(_read(spark, root, "event_rsvps"), fraction, seed)
