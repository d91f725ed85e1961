"""Small helpers for Arrow batches inside Spark tasks, and for storing intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.session import new_run_dir

SLICE_BYTES = 1 << 20
BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of ``text``, and never less than one row.

    Vectorised steps need several times the size of their text, so this bounds a task's memory.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), dtype=np.int64)
        piece = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column of consecutive runs of ``values``."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class CodeCache(dict):
    """Remembers what ``encode`` returns for a piece of text; emptied when it holds ``limit`` pieces."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        codes = self.encode(piece)
        if len(piece) <= 48:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = codes
        return codes


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches that tasks exchange with Python by bytes: texts differ too much in length for a row count."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def storing(spark: SparkSession, job: str) -> Callable[[str, DataFrame], DataFrame]:
    """A function that writes a named table to the shared checkpoint folder and returns it read back.

    This cuts lineage with files that outlive any executor. Each run has a folder of its own.
    """
    folder = new_run_dir(spark, job)

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    return store


def small_enough(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcasting if it has at most ``limit`` rows.

    Beyond that the join shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= limit else df


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
