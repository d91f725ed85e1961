"""Helpers that compare a DataFrame with rows computed by other means."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql: str):
    got, want = rows_of(df), sql_rows(con, sql)
    assert got == want, (f"{sum(got.values())} rows vs {sum(want.values())}; "
                         f"only ours {list((got - want).elements())[:3]}; "
                         f"only expected {list((want - got).elements())[:3]}")
