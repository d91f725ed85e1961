"""Text quality classifier: a factorisation machine over hashed words and structure statistics.

The score of a text with features x is sigmoid(b + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j). The pair term equals
half of (sum_i v_i x_i)^2 - sum_i (v_i x_i)^2, summed over the factors, so scoring takes time linear in the
features. The model is fitted on a bounded number of labelled texts and is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from turnout.llm.batches import list_array, slices, text_bytes
from turnout.llm.words import word_hashes

WORD_BUCKETS = 1 << 14
#: Statistics of a text's structure; each is cut into ranges, and each range is a feature.
STATISTICS = ("bytes", "word length", "letters", "digits", "symbols", "capitals", "distinct words",
              "most frequent word", "words per line", "symbol words")
RANGES = 16
TRAINING_ROWS = 20_000

_BYTE = np.arange(256)
_LETTER = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_SYMBOL = (_BYTE > 32) & ~_LETTER & ~_DIGIT & ~np.isin(_BYTE, [*b".,;:!?'\"-()"])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rows, ids, values)`` of the features of all texts, in the order of the rows.

    Word features have the square root of the word's share as value, so that all words of a text together have
    length 1 whatever its size. Each statistic gives one feature of value 1. Texts that are null, empty or without
    words have statistics only.
    """
    n = len(texts)
    data, offsets = text_bytes(texts)
    hashes, rows, lengths = word_hashes(texts)
    counts = np.bincount(rows, minlength=n)
    pairs, repeats = np.unique(rows * np.int64(WORD_BUCKETS) + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
                               return_counts=True)
    at, word = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    sizes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(counts, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / sizes

    most = np.zeros(n)
    np.maximum.at(most, at, repeats)
    lines = share(_BYTE == 10) * sizes + 1
    symbols = share(_SYMBOL)
    logs = np.log2(1 + np.stack([sizes, np.bincount(rows, lengths, n) / n_words, counts / lines], axis=1))
    ranges = np.stack([
        logs[:, 0] * 0.75, logs[:, 1] * 3, share(_LETTER) * 15.99, np.sqrt(share(_DIGIT)) * 15.99,
        np.sqrt(symbols) * 15.99, np.sqrt(share(_CAPITAL)) * 15.99, np.bincount(at, minlength=n) / n_words * 15.99,
        np.sqrt(most / n_words) * 15.99, logs[:, 2] * 1.5, np.minimum(symbols * sizes / n_words, 1) * 15.99,
    ], axis=1).clip(0, RANGES - 1).astype(np.int64)
    ids = WORD_BUCKETS + np.arange(len(STATISTICS)) * RANGES + ranges
    rows = np.concatenate([at, np.repeat(np.arange(n), len(STATISTICS))])
    order = np.argsort(rows, kind="stable")
    values = np.concatenate([np.sqrt(repeats / n_words[at]), np.ones(ids.size)])
    return rows[order], np.concatenate([word, ids.ravel()])[order], values[order]


@dataclass
class FactorisationMachine:
    """Weights of single features and low-rank factors of their pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """Scores before the sigmoid of ``n`` texts; ``rows`` ascend and each text has a feature."""
        starts = np.searchsorted(rows, np.arange(n))
        scaled = self.factors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[ids] * values, starts) + ((sums * sums).sum(axis=1) - squares) / 2

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability, from 0 to 1, that each text is of good quality."""
        logits = self.logits(*features(texts), len(texts)) if len(texts) else np.zeros(0)
        return 1 / (1 + np.exp(-logits.clip(-30, 30)))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, epochs: int = 5,
        batch: int = 128, rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; ``examples`` are the feature ids and values of each text.

    Without examples, or with one label only, the model gives every text the share of label 1 seen (1/2 for none).
    """
    size = WORD_BUCKETS + len(STATISTICS) * RANGES
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.05, (size, rank)))
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(model.bias, model.weights, np.zeros((size, rank)))
    seen_w, seen_v, seen_b = np.full(size, 1e-8), np.full((size, rank), 1e-8), 1e-8
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            ids = np.concatenate([examples[i][0] for i in chosen])
            values = np.concatenate([examples[i][1] for i in chosen])
            rows = np.repeat(np.arange(len(chosen)), [len(examples[i][0]) for i in chosen])
            logits = model.logits(rows, ids, values, len(chosen))
            error = (1 / (1 + np.exp(-logits.clip(-30, 30))) - labels[chosen]) / len(chosen)
            scaled = model.factors[ids] * values[:, None]
            sums = np.add.reduceat(scaled, np.searchsorted(rows, np.arange(len(chosen))), axis=0)
            touched, place = np.unique(ids, return_inverse=True)
            slope = error[rows] * values
            step_w = np.bincount(place, slope, len(touched)) + decay * model.weights[touched]
            step_v = np.stack([np.bincount(place, slope * (sums[rows, f] - scaled[:, f]), len(touched))
                               for f in range(rank)], axis=1) + decay * model.factors[touched]
            seen_w[touched] += step_w**2
            seen_v[touched] += step_v**2
            seen_b += error.sum() ** 2
            model.weights[touched] -= rate * step_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= rate * step_v / np.sqrt(seen_v[touched])
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: crc32 of its id as text divides by 5. A null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows, ids, values = features(batch["text"])
        counts = np.bincount(rows, minlength=len(batch))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["quality"], list_array(ids.astype(np.int32), counts), list_array(values.astype(np.float32), counts)],
            names=["doc_id", "quality", "ids", "values"])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents that aren't held out, chosen by a hash of their id.

    The bound keeps what the Spark driver gathers small. Labels other than 0 and 1 are left out; a document with
    several labels has the largest.
    """
    chosen = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where(
        ~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    table = texts.select("doc_id", "text", "quality").mapInArrow(
        _feature_rows, "doc_id long, quality int, ids array<int>, values array<float>").limit(2 * max_rows).toArrow()
    table = table.sort_by("doc_id")
    split = [[x.values.to_numpy() for x in table[c]] for c in ("ids", "values")]
    return fit(list(zip(*split, strict=True)), table["quality"].to_numpy().astype(float))


def score_documents(documents: DataFrame, model: FactorisationMachine, threshold: float = 0.3,
                    keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``documents`` (all if not given) with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up, else 0).

    Every text is scored whole. Null and empty texts get the score of a text without words. Columns of
    ``documents`` that have one of the two names are replaced.
    """
    documents = documents.drop("score", "predicted")
    kept = [f for f in documents.schema if keep is None or f.name in keep]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, "text"):
            scores = shared.value.score(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*(f.name for f in kept), "score", "predicted"])

    schema = StructType([*kept, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return documents.mapInArrow(run, schema)
