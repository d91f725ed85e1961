"""Token totals by source, language and tokenizer version, kept current by signed changes.

Totals are sums, so a change needs no recount: a new document adds its tokens, a deleted one subtracts them, and a
revised one does both. Each batch of changes is summed by key and stored under its batch id. A marker file commits it; a batch that is delivered again, or whose job was stopped and started anew, counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.batches import slices
from turnout.llm.token_ids import token_encoder

KEYS = ("source", "lang", "tokenizer")


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` of every whole text; null and empty texts have no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_path).encode
        for batch in slices(batches, "text", 1 << 22):
            counts = np.array([len(encode(t)) // 4 if t else 0 for t in batch["text"].to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], batch["lang"], pa.array(counts)],
                                             names=["doc_id", "source", "lang", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(
        run, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(PurePosixPath(tokenizer_path).stem).alias("tokenizer"), "n_tokens")


def inserted(counts: DataFrame) -> DataFrame:
    """The signed changes that new documents make."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """The signed changes that deleted documents make, given the counts they were added with."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """The signed changes of documents whose text, source, language or tokenizer is another now."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Running totals stored in a folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self) -> dict[str, str]:
        """The folder of each committed batch. Of runs that committed the same batch at once, one counts."""
        folder = self._path(f"{self.folder}/commits")
        names = sorted(s.getPath().getName() for s in self._files.listStatus(folder)) if self._files.exists(folder) else []
        return {name.partition(".")[0]: name for name in reversed(names)}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add signed changes; returns False, and changes nothing, if a batch of this id has been added before.

        The marker is an empty file that names the batch and its folder, so a stop leaves either no marker or a whole one.
        """
        if not batch_id or not all(c.isalnum() or c in "-_" for c in batch_id):
            raise ValueError("a batch id has letters, digits, - and _ only")
        if batch_id in self._committed():
            return False
        name = f"{batch_id}.{uuid.uuid4().hex}"
        changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(
            f"{self.folder}/changes/{name}")
        self._files.create(self._path(f"{self.folder}/commits/{name}"), False).close()
        return self._committed()[batch_id] == name

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all committed batches; keys without documents go."""
        names = self._committed().values()
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        if not names:
            return self.spark.createDataFrame([], schema)
        changes = self.spark.read.schema(schema).parquet(*(f"{self.folder}/changes/{n}" for n in names))
        return changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
            "documents <> 0 OR tokens <> 0")
