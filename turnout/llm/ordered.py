"""Folding the rows of a group in their order, one batch at a time, so that a group of any size needs little memory."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GROUPS_PER_BATCH = 2_000


def fold_in_order(rows: DataFrame, keys: list[str], order: list[str], made: str, start: Callable[[], Any],
                  add: Callable[[Any, pa.RecordBatch], None], finish: Callable[[Any], tuple]) -> DataFrame:
    """For each group of ``keys`` (integer columns without nulls), the columns ``made`` that its rows fold to.

    ``start()`` makes a group's state, ``add(state, batch)`` takes its next rows in the order of ``order``, and
    ``finish(state)`` gives the values of ``made``. Spark sorts the rows, on disk where they are many.
    """
    schema = ", ".join([*(f"{k} long" for k in keys), made])
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found], schema=types)

        key, state, done = None, None, []
        for batch in batches:
            if not len(batch):
                continue
            columns = [batch[k].to_numpy() for k in keys]
            changes = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
            edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:], strict=False):
                group = tuple(int(c[a]) for c in columns)
                if group != key:
                    if key is not None:
                        done.append((*key, *finish(state)))
                    key, state = group, start()
                add(state, batch.slice(a, b - a))
                if len(done) >= GROUPS_PER_BATCH:
                    yield table(done)
                    done = []
        if key is not None:
            done.append((*key, *finish(state)))
        yield table(done)

    out = rows.sparkSession.createDataFrame([], schema).schema
    types = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in out])
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, out)


_ARROW = {"bigint": pa.int64(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64()),
          "array<string>": pa.list_(pa.string())}


class _Joined:
    """A running SHA-256 of texts with a separator between them."""

    def __init__(self, separator: bytes):
        self.separator, self.hash, self.empty = separator, hashlib.sha256(), True

    def add(self, texts: list[str]) -> None:
        if not self.empty:
            self.hash.update(self.separator)
        self.hash.update(self.separator.join(t.encode() for t in texts))
        self.empty = False


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], text: str, separator: str) -> DataFrame:
    """``keys, sha256``: lower-case hex digest of each group's ``text`` values, joined by ``separator`` in their order."""
    return fold_in_order(rows.select(*dict.fromkeys([*keys, *order, text])), keys, order, "sha256 string",
                         lambda: _Joined(separator.encode()), lambda state, batch: state.add(batch[text].to_pylist()),
                         lambda state: (state.hash.hexdigest(),))
