"""Exact near-duplicate groups of documents: a range join under the Jaccard distance of word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least ``percent`` hundredths. The join
works in three steps:

1. *Regions.* Unlike texts are all at distance 1, so pivots alone cannot tell them apart. Each set is therefore cut
   by hash into more slices than two linked sets can have differences; by the pigeonhole principle linked sets have
   an equal slice. More slices than needed are cut, so that linked sets have several equal ones, and each set can do
   without its most frequent slices, which come from passages that many unlike documents share. Documents joined by the
   other slices form a region, and no link leaves a region.
2. *Shells.* A region too large for one task is cut by the distance to a pivot document. By the triangle inequality
   linked documents lie in the same or in neighbouring shells, so each block meets only those.
3. *Voronoi cells.* Inside a task, pivots split the documents into cells, documents near a border are copied into
   the neighbouring cell, and cells are split again until they are small enough for exact comparison.

Only links that join groups leave a task, so a group of n copies costs n rows and not n squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.batches import list_array, slices, small_enough
from turnout.llm.words import mix, shingle_sets
from turnout.operators.graph import connected_components

BLOCK_DOCUMENTS = 2048
CELL_DOCUMENTS = 256
BAND_RATIO = 1.5
#: Runs of equal keys are counted up to this length; longer ones are equally frequent.
LONG_RUN = 4096
#: The lowest bits of a slice key hold the band of set sizes that the slice was cut for.
BAND_BITS = 7


def _bands(percent: int) -> np.ndarray:
    """Lower bounds of set sizes that share a number of slices."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * BAND_RATIO)))
    return np.array(bounds, dtype=np.int64)


def slice_keys(sets: list[np.ndarray], percent: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """``(keys, spare)``: the keys of each set's slices, and for each key how many keys of its band the set can spare.

    If the smaller set has n elements, linked sets differ in at most n * (100 - percent) / percent of them, and in no
    more slices. A band of sizes is cut into a third more slices than that. Of its u slices that aren't empty, a set
    shares all but that number with a linked one. So if all sets leave out their last slices in one common order, each
    as many as it can spare, two linked sets still share the first of their equal slices. A set with too few slices that
    aren't empty uses the empty ones as keys too and spares none. A set that may be the larger one of a pair in the band
    below also gets that band's slices.
    """
    bounds, out, spares = _bands(percent), [], []
    for found in sets:
        n, keys, spare = len(found), [], []
        own = int(np.searchsorted(bounds, n, side="right")) - 1
        band = own
        while n and band >= 0 and (band == own or (bounds[band + 1] - 1) * 100 >= n * percent):
            most = int(bounds[band + 1] - 1) * (100 - percent) // percent
            if most:
                count = most + most // 3 + 3
                part = (found % np.uint64(count)).astype(np.int64)
                sums = np.zeros(count, dtype=np.uint64)
                np.add.at(sums, part, mix(found + np.uint64(band)))
                used = np.bincount(part, minlength=count) > 0
                more = int(np.count_nonzero(used)) - most - 1
                if more < 0:
                    used[:] = True
                which = np.flatnonzero(used).astype(np.uint64)
                hashes = mix(sums[used] + mix(which * np.uint64(1009) + np.uint64(band)))
                keys.append(hashes >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band))
                spare.append(np.full(len(which), max(more, 0), dtype=np.int32))
            band -= 1
        out.append(np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64))
        spares.append(np.concatenate(spare) if spare else np.zeros(0, dtype=np.int32))
    return out, spares


def _sketches(percent: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            keys, spares = slice_keys(sets, percent)
            lengths = np.array([len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([mix(s ^ np.uint64(77)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                list_array(np.concatenate(keys).view(np.int64), lengths),
                list_array(np.concatenate(spares), lengths),
            ], names=["doc_id", "n_shingles", "hash_a", "hash_b", "keys", "spares"])
    return run


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to rows sorted by key how often the key occurs, and leave out keys that occur once.

    Counts end at ``LONG_RUN``, which bounds what a task holds. The first and the last key of a partition may go on in its
    neighbours; they count as that frequent everywhere, so all rows of a key agree.
    """
    names = ["key", "doc_id", "spare"]
    held, border, long_key = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)], None, None

    def counted(columns, counts):
        keep = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (*columns, counts)], names=[*names, "n"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [np.concatenate([h, batch[name].to_numpy()]) for h, name in zip(held, names, strict=True)]
        keys = rows[0]
        border = keys[0] if border is None else border
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        lengths = np.diff(np.append(starts, len(keys)))
        counts = np.repeat(np.minimum(lengths, LONG_RUN), lengths).astype(np.int32)
        counts[(keys == border) | (keys == long_key if long_key is not None else False)] = LONG_RUN
        end = int(starts[-1])
        if keys[-1] == long_key or len(keys) - end >= LONG_RUN:
            end, long_key = len(keys), keys[-1]
        yield counted([c[:end] for c in rows], counts[:end])
        held = [c[end:] for c in rows]
    yield counted(held, np.full(len(held[0]), LONG_RUN, dtype=np.int32))


def _shingle_rows(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            yield pa.RecordBatch.from_arrays(
                [batch["region"], batch["doc_id"],
                 list_array(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]))],
                names=["region", "doc_id", "shingles"])
    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of each run of equal keys, in sorted rows, to the first one of the run.

    A run may go on in the next partition, so the first and the last document of a partition are given with their key.
    """
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64()), ("key", pa.int64())])
    run_key = run_doc = last = None
    for batch in batches:
        keys, docs = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
        if not len(keys):
            continue
        new = np.append(True, keys[1:] != keys[:-1])
        if run_doc is None:
            yield pa.RecordBatch.from_arrays([pa.array(docs[:1]), pa.nulls(1, pa.int64()), pa.array(keys[:1])], schema=schema)
        first = docs[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        if run_key == keys[0]:
            first[:np.append(np.flatnonzero(new)[1:], len(keys))[0]] = run_doc
        linked = first != docs
        yield pa.RecordBatch.from_arrays(
            [pa.array(first[linked]), pa.array(docs[linked]), pa.nulls(int(linked.sum()), pa.int64())], schema=schema)
        run_key, run_doc, last = keys[-1], first[-1], (docs[-1:], keys[-1:])
    if last:
        yield pa.RecordBatch.from_arrays([pa.array(last[0]), pa.nulls(1, pa.int64()), pa.array(last[1])], schema=schema)


class _Groups:
    """Union-find over positions; the smallest position is the root."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)


def _common(codes: list[np.ndarray], rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many elements each of ``rows`` shares with each of ``others``."""
    shared = np.zeros((len(rows), len(others)), dtype=np.float32)
    left, right = np.concatenate([codes[i] for i in rows]), np.concatenate([codes[i] for i in others])
    at_left = np.repeat(np.arange(len(rows)), [len(codes[i]) for i in rows])
    at_right = np.repeat(np.arange(len(others)), [len(codes[i]) for i in others])
    both = np.intersect1d(left, right)
    step = max(256, (1 << 24) // (len(rows) + len(others)))
    for a in range(0, len(both), step):
        part = both[a:a + step]
        sides = []
        for values, at, n in ((left, at_left, len(rows)), (right, at_right, len(others))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            side = np.zeros((n, len(part)), dtype=np.float32)
            side[at[hit], place[hit]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared.astype(np.int64)


def link_sets(sets: list[np.ndarray], percent: int, cell: int = CELL_DOCUMENTS) -> np.ndarray:
    """For each set, the smallest position that it reaches by links of at least ``percent`` hundredths."""
    sizes, groups = np.array([len(s) for s in sets], dtype=np.int64), _Groups(len(sets))
    radius = 1 - percent / 100 + 1e-9

    def compare(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        shared = _common(sets, rows, others)
        union = sizes[rows][:, None] + sizes[others][None, :] - shared
        for a, b in np.argwhere(100 * shared >= percent * union).tolist():
            if rows[a] != others[b]:
                groups.join(int(rows[a]), int(others[b]))
        return 1 - shared / np.maximum(union, 1)

    todo = [np.flatnonzero(sizes)]
    while todo:
        members = todo.pop()
        if len(members) <= cell:
            if len(members) > 1:
                compare(members, members)
            continue
        pivots = members[np.linspace(0, len(members) - 1, 2 + len(members) // cell).astype(int)]
        distance = compare(members, pivots)
        nearest = distance.argmin(axis=1)
        border = distance.min(axis=1) + 2 * radius
        for k in range(len(pivots)):
            home = members[nearest == k]
            window = members[distance[:, k] <= border]
            if not len(home):
                continue
            if len(window) <= 0.7 * len(members):
                todo.append(window)
            else:  # the cell borders on nearly everything: meet it in strips
                for a in range(0, len(window), cell):
                    compare(home, window[a:a + cell])
    return np.array([groups.root(i) for i in range(len(sets))], dtype=np.int64)


def _link_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        flat = table["shingles"].combine_chunks()
        values, offsets = flat.values.to_numpy(zero_copy_only=False), flat.offsets.to_numpy()
        roots = link_sets([values[a:b] for a, b in zip(offsets, offsets[1:], strict=False)], percent)
        linked = ids != ids[roots]
        return pa.table({"u": ids[roots][linked], "v": ids[linked]})
    return run


def _blocks(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Add block pairs ``(a, b)`` to each member: those in which it meets all documents that it may link with."""
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("pivot_id"))
    small = members.join(sizes.where(F.col("n") <= block).select("region"), "region").select(
        "region", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "doc_id", "shingles")
    large = sizes.where(F.col("n") > block)
    pivots = members.join(large.select("region", F.col("pivot_id").alias("doc_id")), ["region", "doc_id"]).groupBy(
        "region").agg(F.first("shingles").alias("pivot"))
    shared = F.size(F.array_intersect("shingles", "pivot"))
    distance = 1 - shared / (F.size("shingles") + F.size("pivot") - shared)
    shells = members.join(pivots, "region").select(
        "region", "doc_id", "shingles", F.floor(distance / (1 - percent / 100 + 1e-9)).alias("shell"))
    parts = shells.groupBy("region", "shell").agg(F.ceil(F.count(F.lit(1)) / F.lit(block // 2)).alias("parts"))
    own = shells.join(parts, ["region", "shell"]).withColumn(
        "own", F.shiftleft("shell", 40) + F.pmod(F.xxhash64("doc_id"), "parts")).drop("parts")
    meets = own.withColumn("other_shell", F.explode(F.array(*[F.col("shell") + d for d in (-1, 0, 1)]))).join(
        parts.select("region", F.col("shell").alias("other_shell"), "parts"), ["region", "other_shell"])
    meets = meets.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn(
        "other", F.shiftleft("other_shell", 40) + F.col("part"))
    return small.unionByName(meets.select(
        "region", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "doc_id", "shingles"))


def similar_documents(documents: DataFrame, store: Callable[[str, DataFrame], DataFrame], percent: int = 90,
                      width: int = 3, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (columns ``doc_id`` and ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own included. Texts that are null,
    empty or without words have no shingles and link with nothing. Rows that repeat a ``doc_id`` count as the same
    document in every link, and each gives a row. A null ``doc_id`` links with nothing and has a null component.
    ``store(name, df)`` writes a table to shared storage and returns it read back.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    sketches = store("sketches", texts.mapInArrow(
        _sketches(percent, width),
        "doc_id long, n_shingles long, hash_a long, hash_b long, keys array<long>, spares array<int>"))
    same = ["hash_a", "hash_b", "n_shingles"]
    known = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = known.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = store("repeats", known.select("doc_id", *same).join(firsts, same).where("first_id < doc_id").select(
        F.col("first_id").alias("u"), F.col("doc_id").alias("v")).distinct())
    entries = known.join(small_enough(repeats.select(F.col("v").alias("doc_id"))), "doc_id", "left_anti").select(
        "doc_id", F.explode(F.arrays_zip("keys", "spares")).alias("slice")).select(
        F.col("slice.keys").alias("key"), "doc_id", F.col("slice.spares").alias("spare"))
    shared = entries.repartitionByRange("key", "doc_id").sortWithinPartitions("key").mapInArrow(
        _shared_keys, "key long, doc_id long, spare int, n int")
    frequent_first = Window.partitionBy("doc_id", F.col("key").bitwiseAND((1 << BAND_BITS) - 1)).orderBy(
        F.desc("n"), F.desc("key"))
    rare = store("rare", shared.withColumn("place", F.row_number().over(frequent_first)).where(
        "place > spare").select("key", "doc_id"))
    runs = store("runs", rare.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(
        _runs, "u long, v long, key long"))
    borders = runs.where("key IS NOT NULL").select("key", "u")
    across = borders.join(borders.groupBy("key").agg(F.min("u").alias("first")), "key").where("first < u").select(
        F.col("first").alias("u"), F.col("u").alias("v"))
    candidates = runs.where("key IS NULL").select("u", "v").unionByName(across).distinct()
    regions = store("regions", connected_components(candidates, lambda name, df: store(f"regions_{name}", df)).select(
        F.col("node").alias("doc_id"), F.col("root").alias("region")))
    members = store("members", texts.join(small_enough(regions), "doc_id").mapInArrow(
        _shingle_rows(width), "region long, doc_id long, shingles array<long>"))
    near = _blocks(members, percent, block).groupBy("region", "a", "b").applyInArrow(
        _link_block(percent), "u long, v long")
    links = near.unionByName(repeats).distinct()
    groups = connected_components(links, lambda name, df: store(f"links_{name}", df))
    return sketches.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
