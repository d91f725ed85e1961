"""Exact near-duplicate links between embeddings: a metric range join with pivots.

Vectors are scaled to length 1, so a cosine of at least c means a distance of at most r = sqrt(2 - 2c). Pivots cut
the vectors of each label into cells, one for each nearest pivot. By the triangle inequality, a vector within r of one
in the cell of pivot p is at most 2r further from p than from its own pivot; such vectors are copied into the cell.
So each vector meets all of its links in its own cell, and cells join independently.

In high dimensions unlike vectors are about equally far from everything, and most of them border on most cells. The
number of pivots therefore grows only as labels outgrow a cell. A cell that is still too large is cut into blocks
of bounded size that are joined one by one, so a large group of near copies needs no large task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import list_array
from turnout.operators.graph import connected_components

CELL_VECTORS = 16_384
BLOCK_VECTORS = 4_096
MAX_PIVOTS = 256


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, vectors)``: the places of usable vectors, and these in double precision at length 1.

    Null vectors, zero vectors and those with null or non-finite components are left out, and so are those of another
    length than the first.
    """
    lists = [x.values.to_numpy(zero_copy_only=False).astype(np.float64) if x.is_valid else np.zeros(0) for x in column]
    width = next((len(v) for v in lists if len(v)), 0)
    rows = np.array([i for i, v in enumerate(lists) if width and len(v) == width], dtype=np.int64)
    vectors = np.stack([lists[i] for i in rows]) if len(rows) else np.zeros((0, width))
    largest = np.abs(vectors).max(axis=1, initial=0)
    usable = np.isfinite(largest) & (largest > 0)
    vectors = vectors[usable] / largest[usable, None]
    return rows[usable], vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _components(near: np.ndarray, n_homes: int, nodes: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all nodes connected by the matrix ``near`` (homes by others): each to the smallest one."""
    left, out = set(np.flatnonzero(near.any(axis=1)).tolist()), []
    while left:
        rows, seen, reached = np.array([left.pop()]), np.zeros(near.shape[1], dtype=bool), []
        while len(rows):
            reached.append(rows)
            new = near[rows].any(axis=0) & ~seen
            seen |= new
            rows = np.array([i for i in np.flatnonzero(near[:, new].any(axis=1)).tolist() if i in left], dtype=np.int64)
            left.difference_update(rows.tolist())
        ids = np.unique(np.concatenate([nodes[np.concatenate(reached)], nodes[n_homes:][seen]]))
        out.extend((int(ids[0]), int(i)) for i in ids[1:])
    return out


def _join_block(least: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        home = table["home"].to_numpy()
        ids, flat = table["node"].to_numpy(), table["vector"].combine_chunks().values.to_numpy()
        vectors = flat.reshape(len(ids), -1)
        order = np.argsort(~home, kind="stable")
        n, ids, vectors = int(home.sum()), ids[order], vectors[order]
        near = vectors[:n] @ vectors[n:].T >= least
        near &= ids[:n, None] != ids[None, n:]
        counts = near.sum(axis=1)
        links = _components(near, n, ids)
        return pa.table({
            "u": pa.array([*ids[:n][counts > 0].tolist(), *(a for a, _ in links)], pa.int64()),
            "v": pa.array([*[None] * int((counts > 0).sum()), *(b for _, b in links)], pa.int64()),
            "n": pa.array([*counts[counts > 0].tolist(), *[0] * len(links)], pa.int64())})
    return run


def near_vectors(embeddings: DataFrame, store: Callable[[str, DataFrame], DataFrame], least: float = 0.93,
                 cell: int = CELL_VECTORS, block: int = BLOCK_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings`` (``vec_id, embedding, label``).

    Vectors link if their labels are equal and not null, their lengths are equal and their cosine is at least ``least`` in double precision.
    ``component_id`` is the smallest ``vec_id`` that links reach, its own included, and ``kept`` marks that vector.
    Vectors that are null, zero or not finite link with nothing, and neither does a null ``vec_id``, whose component is
    null. Rows that repeat a ``vec_id`` count as one vector in every link; of different ones the smallest counts.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    known = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    usable = known.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                         & F.exists("embedding", lambda x: x != 0)).withColumn("width", F.size("embedding"))
    # Lengths whose labels all fit into a cell need no pivots.
    large = usable.groupBy("label", "width").count().groupBy("width").agg(F.max("count").alias("n")).where(F.col("n") >= cell).collect()
    pivots = {}
    for width, n in large:
        sample = usable.where(F.col("width") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_PIVOTS, 1 + n // cell))
        pivots[width] = unit_vectors(sample.select("embedding").toArrow()["embedding"].combine_chunks())[1]
    reach = 2 * np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                widths = pc.list_value_length(part["embedding"])
                for width in pc.unique(widths).to_pylist():
                    same = part.filter(pc.equal(widths, width))
                    at, vectors = unit_vectors(same["embedding"])
                    if not len(at):
                        continue
                    row, pivot, own = np.arange(len(at)), np.zeros(len(at)), np.ones(len(at), dtype=bool)
                    if width in pivots:
                        distance = np.sqrt(np.maximum(0, 2 - 2 * (vectors @ pivots[width].T)))
                        row, pivot = np.nonzero(distance <= distance.min(axis=1, keepdims=True) + reach)
                        own = distance.argmin(axis=1)[row] == pivot
                    yield pa.RecordBatch.from_arrays([
                        same["vec_id"].take(pa.array(at[row])), same["label"].take(pa.array(at[row])),
                        pa.array(np.full(len(row), width, dtype=np.int32)), pa.array(pivot.astype(np.int32)), pa.array(own),
                        list_array(vectors[row].ravel(), np.full(len(row), width)),
                    ], names=["node", "label", "width", "cell", "own", "vector"])

    label_type = dict(rows.dtypes)["label"]
    placed = store("cells", known.groupBy("vec_id", "label").agg(F.min("embedding").alias("embedding")).mapInArrow(
        cells, f"node long, label {label_type}, width int, cell int, own boolean, vector array<double>"))
    parts = placed.groupBy("label", "width", "cell").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if("own") / F.lit(block))).cast("int").alias("homes"),
        F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("others"))
    spread = F.xxhash64("node")
    placed = placed.join(parts, ["label", "width", "cell"])
    homes = placed.where("own").withColumn("a", F.pmod(spread, "homes").cast("int")).withColumn(
        "b", F.explode(F.sequence(F.lit(0), F.col("others") - 1))).withColumn("home", F.lit(True))
    others = placed.withColumn("b", F.pmod(spread, "others").cast("int")).withColumn(
        "a", F.explode(F.sequence(F.lit(0), F.col("homes") - 1))).withColumn("home", F.lit(False))
    found = store("links", homes.unionByName(others).select("label", "width", "cell", "a", "b", "home", "node", "vector").groupBy(
        "label", "width", "cell", "a", "b").applyInArrow(_join_block(least), "u long, v long, n long"))
    counts = found.where("v IS NULL").groupBy(F.col("u").alias("vec_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("v IS NOT NULL").select("u", "v").distinct(),
                                  lambda name, df: store(f"groups_{name}", df))
    return rows.select("vec_id").join(counts, "vec_id", "left").join(
        groups, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("root", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))
