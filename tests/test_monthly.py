"""Tables stored by month: purges and changes rewrite only the months that they concern."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from comparing import assert_same
from turnout.operators import history, privacy
from turnout.plans import monthly_jobs as monthly
from turnout.plans.privacy_jobs import DEFAULT_RETENTION_AS_OF as AS_OF
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir
from turnout.sources.tables import read_table


def files(location: str) -> dict[str, set[str]]:
    """Parquet files by month."""
    return {d[6:]: {f for f in os.listdir(f"{location}/{d}") if f.endswith(".parquet")}
            for d in os.listdir(location) if d.startswith("month=")}


def test_purge_rewrites_only_the_month_of_the_cutoff(spark, root, duck):
    location = f"{new_run_dir(spark, 'test-purge')}/event_rsvps"
    rsvps = read_table(spark, root, "event_rsvps")
    table = monthly.store_by_month(spark, location, rsvps, "responded_at")
    stored = files(location)
    for _ in range(2):
        monthly.purge_months(table, "responded_at", AS_OF, 730)
        assert_same(table.read().select(rsvps.columns), duck, privacy.RETENTION_SQL_TEMPLATE.format(as_of=AS_OF.isoformat(), days=730))
    left = files(location)
    assert (AS_OF - dt.timedelta(days=730)).date() == dt.date(2024, 4, 1)  # the first instant of a month: nothing to rewrite
    assert all(left.get(m, set()) == (stored[m] if m >= "2024-04-01" else set()) for m in stored)
    monthly.purge_months(table, "responded_at", AS_OF, 720)
    assert {m for m, f in files(location).items() if f != left.get(m, set())} == {"2024-04-01"}
    assert_same(table.read().select(rsvps.columns), duck, privacy.RETENTION_SQL_TEMPLATE.format(as_of=AS_OF.isoformat(), days=720))


def test_a_month_that_loses_all_versions_is_emptied(spark):
    """Made-up answers of one member, one without a time: they are deleted one after the other."""
    rows = spark.createDataFrame([("0", "e", "m", 0, None), ("1", "e", "m", 1, dt.datetime(2025, 1, 5)), ("2", "e", "m", 2, dt.datetime(2025, 3, 5))],
                                 "event_rsvp_id string, event_id string, member_id string, rsvp_status int, responded_at timestamp")
    run = new_run_dir(spark, "test-emptied")
    store = TableStore(spark, f"{run}/work")
    table = monthly.store_by_month(spark, f"{run}/history", history.rsvp_history_scd2(rows), "valid_from")
    for left in (rows.where("event_rsvp_id <> '1'"), rows.where("event_rsvp_id = '2'"), rows.limit(0)):
        monthly.refresh_history(table, store, rows, left, rows.select("event_rsvp_id"))
        assert sorted(r.event_rsvp_id for r in table.read().collect()) == [r.event_rsvp_id for r in left.collect()]
