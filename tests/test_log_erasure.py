"""Erasure from the change feed and landed files."""

from __future__ import annotations

import csv

import pytest

from comparing import sql_rows
from turnout.operators import log_erasure
from turnout.plans import privacy_jobs
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir
from turnout.sources.tables import SOURCE_TABLES, read_table, read_tables


def fields(line: str) -> set[str]:
    return {f.strip(" ").lower() for f in next(csv.reader([line], strict=False), [])}


@pytest.fixture(scope="module")
def erased(spark, root):
    store = TableStore(spark, new_run_dir(spark, "test-logs"))
    for name in ("rsvp_changes", "export_lines"):
        store.write(name, read_table(spark, root, name))
    report = privacy_jobs.erase_from_logs(read_table(spark, root, "erasure_requests"), read_tables(spark, root, SOURCE_TABLES), store)
    return store, {r[0]: r[1:] for r in report}


def test_logs_lose_exactly_the_erased_rows(root, duck, erased):
    store, report = erased
    (n_before, n_erased), = sql_rows(duck, log_erasure.ERASED_CHANGES_SQL)
    assert n_erased and report["rsvp_changes"] == (n_before, n_erased, n_before - n_erased)
    ids = {i for i, in sql_rows(duck, log_erasure.ERASED_IDS_SQL)}
    lines = duck.sql("SELECT file_name, line_number, line FROM export_lines").fetchall()
    kept = [r for r in lines if r[1] == 1 or not fields(r[2]) & ids]
    assert 0 < len(kept) < len(lines)
    assert sorted(map(tuple, store.read("export_lines").select("file_name", "line_number", "line").collect())) == sorted(kept)


def test_a_second_run_erases_nothing_more(spark, root, erased):
    store, _ = erased
    empty = {n: t.limit(0) for n, t in read_tables(spark, root, SOURCE_TABLES).items()}  # their rows have gone by now
    again = privacy_jobs.erase_from_logs(read_table(spark, root, "erasure_requests"), empty, store)
    assert [r[2] for r in again] == [0, 0]


def test_fields_are_found_whatever_their_quotes(spark):
    """Made-up lines: closed, doubled and open quotes."""
    lines = ['A, b ,"c,1"', '"say ""x""",d', 'e,"open,f', '"G "', ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "n int, line string")
    got = [set(r[0]) for r in rows.orderBy("n").select(log_erasure.line_fields("line")).collect()]
    assert got == [{"a", "b", "c,1"}, {'say "x"', "d"}, {"e", "open,f"}, {"g"}, {""}]
