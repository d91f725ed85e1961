"""Key ranges of parallel database reads. No database is read here."""

from __future__ import annotations

import duckdb
import pytest

from turnout.sources.jdbc import uuid_range_predicates


@pytest.mark.parametrize("kind", ["UUID", "VARCHAR"])
@pytest.mark.parametrize("n_ranges", [16, 256])
def test_each_id_is_in_one_range(kind, n_ranges):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT CAST(uuid() AS {kind}) AS id FROM range(5000)")
    for edge in ("0" * 8, "0fffffff", "10000000", "f0000000", "f" * 8):
        con.execute(f"INSERT INTO t VALUES ('{edge}-0000-0000-0000-000000000000')")
    hits = " + ".join(f"CAST({p} AS INTEGER)" for p in uuid_range_predicates("id", n_ranges))
    assert con.execute(f"SELECT MIN({hits}), MAX({hits}), COUNT(*) FROM t").fetchone() == (1, 1, 5005)
