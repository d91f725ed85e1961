"""Everything held about a person, reminders and anonymous releases on rows with odd values."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
from collections import Counter, defaultdict

from comparing import rows_of
from turnout.operators import anonymity, reminders, subject_access
from turnout.plans import privacy_jobs
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir

DAY = dt.datetime(2026, 4, 1)
RSVPS = "event_rsvp_id string, event_id string, member_id string, rsvp_status int, responded_at timestamp"


def norm(value) -> str:
    return (value or "").strip(" ").lower()


def rows_held(duck) -> Counter:
    """The same search row by row, with Python's own CSV reader."""
    subjects = {norm(r[0]) for r in duck.sql("SELECT subject_id FROM erasure_requests WHERE subject_kind = 'member'").fetchall()} - {""}
    out, keys = Counter(), defaultdict(set)
    for m, in duck.sql("SELECT membership_id FROM memberships").fetchall():
        out[norm(m), "memberships", m] += norm(m) in subjects
    for key, m in duck.sql("SELECT event_rsvp_id, member_id FROM event_rsvps").fetchall():
        if norm(m) in subjects:
            out[norm(m), "event_rsvps", key] += 1
            keys[norm(key)].add(norm(m))
    feed = duck.sql("SELECT lsn, event_rsvp_id, member_id FROM rsvp_changes").fetchall()
    for lsn, key, m in feed:
        if norm(m) in subjects:
            out[norm(m), "rsvp_changes", str(lsn)] += 1
            keys[norm(key)].add(norm(m))
    for lsn, key, m in feed:
        for owner in keys[norm(key)] if m is None else ():
            out[owner, "rsvp_changes", str(lsn)] += 1
    for name, n, line in duck.sql("SELECT file_name, line_number, line FROM export_lines WHERE line_number > 1").fetchall():
        for owner in {norm(f) for f in next(csv.reader([line], strict=False), [])} & subjects:
            out[owner, "export_lines", f"{name}:{n}"] += 1
    return +out


def test_export_holds_every_row_about_a_member(spark, root, duck):
    rows = privacy_jobs.subject_access_export(spark, root).collect()
    want = rows_held(duck)
    assert {table for _, table, _ in want} == {"memberships", "event_rsvps", "rsvp_changes", "export_lines"}
    assert Counter((r.subject_id, r.table_name, r.row_id) for r in rows) == want
    stored = {r[0]: r for r in duck.sql("SELECT event_rsvp_id, event_id, responded_at FROM event_rsvps").fetchall()}
    for r in (r for r in rows if r.table_name == "event_rsvps"):
        content = json.loads(r.content)
        assert (content["event_rsvp_id"], content["event_id"], dt.datetime.fromisoformat(content["responded_at"])) == stored[r.row_id]


def test_each_subject_has_a_folder_of_its_own(spark):
    store = TableStore(spark, new_run_dir(spark, "test-exports"))
    rows = spark.createDataFrame([("a", "teams", "1", "{}"), ("1e5", "teams", "1", "{}"), ("a", "teams", "1", "{}")],
                                 "subject_id string, table_name string, row_id string, content string")
    assert rows_of(privacy_jobs.export_subjects(store, rows)) == rows_of(rows)
    folders = [f for f in os.listdir(store.current_path(privacy_jobs.SUBJECT_EXPORTS)) if "=" in f]
    assert sorted(folders) == ["subject_id=1e5", "subject_id=a"]


def test_a_delete_belongs_to_everyone_its_key_names(spark):
    """Made-up changes: an answer that moved from one member to another and was deleted after that."""
    requests = spark.createDataFrame([("1", "member", " A "), ("2", "member", "a"), ("3", "member", "b"), ("4", "member", " "),
                                      ("5", "team", "c"), ("6", "member", None)], "request_id string, subject_kind string, subject_id string")
    members = spark.createDataFrame([("c", "t")], "membership_id string, group_id string")
    changes = spark.createDataFrame([(1, "K", "a"), (2, "k", "B"), (3, "k ", None), (4, "other", None), (3, "k", None)],
                                    "lsn long, event_rsvp_id string, member_id string")
    lines = spark.createDataFrame([("f", 1, "a"), ("f", 2, '"A",b,a'), ("f", 3, None)], "file_name string, line_number long, line string")
    rows = subject_access.rows_about(requests, members, spark.createDataFrame([], RSVPS), changes, lines)
    assert sorted((r.subject_id, r.row_id) for r in rows.collect()) == [
        ("a", "1"), ("a", "3"), ("a", "3"), ("a", "f:2"), ("b", "2"), ("b", "3"), ("b", "3"), ("b", "f:2")]


def test_reminders_follow_the_latest_answer(spark):
    """Made-up answers of five members, one of them from another team and one unknown."""
    events = spark.createDataFrame([("e", "t", DAY), ("late", "t", DAY + dt.timedelta(days=7))],
                                   "event_id string, team_id string, event_start timestamp")
    members = spark.createDataFrame([(m, "t") for m in "abcd"] + [("guest", "u"), ("idle", "u")], "membership_id string, group_id string")
    answers = spark.createDataFrame([
        ("1", "e", "a", 1, DAY), ("2", "e", "b", 1, DAY), ("3", "e", "b", None, DAY), ("4", "e", "c", 0, DAY),
        ("5", "e", "c", 2, DAY + dt.timedelta(seconds=1)), ("6", "e", "guest", 0, DAY), ("7", "e", "stranger", 0, DAY)], RSVPS)
    found = reminders.unanswered_invitations(events, members, answers, DAY, 7).select("event_id", "member_id", "rsvp_status", "n_answers")
    assert sorted(map(tuple, found.collect())) == [("e", "b", None, 2), ("e", "d", None, 0), ("e", "guest", 0, 1)]


def test_groups_coarsen_until_they_are_large_enough(spark):
    """Made-up join dates: two on one day, two more in that month, one in that year, and two in other years."""
    days = ["2024-02-03", "2024-02-03", "2024-02-10", "2024-02-11", "2024-07-01", "2022-01-01", "2021-01-01"]
    cells = spark.createDataFrame([(None, "admin", dt.date.fromisoformat(d), 1, 1, 0) for d in days] + [
        ("NOR", "admin", dt.date(2024, 2, 3), 1, 5, 5)],
        "country_code string, role_title string, joined date, n_members long, n_answers long, n_accepted long")
    rows = anonymity.release_in_groups(cells, 2).collect()
    assert sorted((str(r.joined_from), str(r.joined_to), r.n_members) for r in rows) == [
        ("2024-02-01", "2024-02-29", 2), ("2024-02-03", "2024-02-03", 2), ("None", "None", 3)]
    assert anonymity.release_in_groups(cells.limit(0), 2).count() == 0
