"""Finds benchmark passages inside documents, whole or lightly edited.

A passage of L characters with at most k edits still shares L + 1 - q * (k + 1) of its q-grams with the text it was
copied into, and all of them lie on k + 1 neighbouring diagonals (text position minus passage position). So shared
q-grams are counted in overlapping bands of diagonals, bands with too few of them are out, and an alignment limited to
the band decides the rest. Letters are compared in lower case; other characters than letters and digits count as one
space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import slices
from turnout.llm.words import mix

GRAM = 12
EDIT_SHARE = 0.05
BLOCK_CHARACTERS = 8_000_000

_WORD_CHARACTER = np.array([chr(c).isalnum() for c in range(0xD800)] + [True] * (0x110000 - 0xD800))
_FILTER_BITS = 22
#: Added to diagonals so that none is negative.
_DIAGONALS = 1 << 30


def normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts after normalisation, and each text's offsets into them; null counts as empty."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    word = _WORD_CHARACTER[codes]
    keep = word.copy()
    keep[1:] |= word[:-1]  # of a run of other characters, the first stays, as a space
    offsets = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[np.concatenate([[0], ends])]
    return np.where(word, codes, np.uint32(32))[keep], offsets


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of each run of ``q`` code points."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    runs, width, total, done = codes.astype(np.uint64) + np.uint64(1), 1, np.zeros(n, dtype=np.uint64), 0
    while True:  # runs of 1, 2, 4 ... characters make up those of q
        if q & width:
            total = total * np.uint64(pow(base, width, 2**64)) + runs[done:done + n]
            done += width
        if done == q:
            return mix(total)
        runs = runs[:-width] * np.uint64(pow(base, width, 2**64)) + runs[width:]
        width *= 2


def banded_distance(passage: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> int:
    """Fewest edits that turn the passage into some part of the text, on diagonals ``low`` to ``high``.

    Returns ``most + 1`` if it takes more than ``most``.
    """
    step = np.arange(high - low + 1)
    part = text[max(0, low):max(0, high + len(passage))]  # all that the band can meet
    padded = np.concatenate([np.zeros(max(0, -low), np.uint32), part, np.zeros(len(passage) + len(step), np.uint32)])
    row = np.zeros(len(step), dtype=np.int64)
    for i, code in enumerate(passage):
        new = row + (padded[i:i + len(step)] != code)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - step) + step
        if row.min() > most:
            return most + 1
    return int(row.min())


class PassageIndex:
    """The q-grams of a set of passages, with each passage's edit budget.

    A passage too short for the bound gets the largest budget at which one shared q-gram is certain. Passages of fewer than
    ``q`` characters are looked up whole, without edits, and only as whole words: inside a word they would say nothing.
    """

    def __init__(self, ids: list[int], texts: pa.Array, q: int = GRAM, edit_share: float = EDIT_SHARE):
        codes, offsets = normalised(texts)
        parts = [codes[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
        parts = [p[(p != 32).argmax():len(p) - (p[::-1] != 32).argmax()] if len(p) else p for p in parts]
        kept = [i for i, p in enumerate(parts) if len(p) >= q]
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, part in enumerate(parts):
            if 0 < len(part) < q:
                same = self.short.setdefault(len(part), {})
                same.setdefault(int(gram_hashes(part, len(part))[0]), []).append(ids[i])
        self.q, self.ids, self.passages = q, np.array([ids[i] for i in kept], dtype=np.int64), [parts[i] for i in kept]
        lengths = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.budget = np.minimum((lengths * edit_share).astype(np.int64), (lengths - q) // q)
        self.least = lengths + 1 - q * (self.budget + 1)
        grams = [gram_hashes(p, q) for p in self.passages]
        flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """``(row, passage id, edits)`` of each passage found in each text."""
        codes, offsets = normalised(texts)
        return sorted([*self._search_short(codes, offsets), *self._search_long(codes, offsets)])

    def _search_short(self, codes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        begins, ends = np.append(True, codes == 32), np.append(codes == 32, True)  # may a word begin or have ended here
        begins[offsets] = ends[offsets] = True
        found = set()
        for length, known in self.short.items():
            hashes = gram_hashes(codes, length)
            at = np.flatnonzero(np.isin(hashes, np.array(list(known), dtype=np.uint64)) & begins[:len(hashes)]
                                & ends[length:length + len(hashes)])
            rows = np.searchsorted(offsets, at, side="right") - 1
            inside = at + length <= offsets[rows + 1]
            for row, value in zip(rows[inside].tolist(), hashes[at[inside]].tolist(), strict=True):
                found.update((row, item, 0) for item in known[value])
        return found

    def _search_long(self, codes: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        if not len(self.grams):
            return []
        hashes = gram_hashes(codes, self.q)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        rows = np.searchsorted(offsets, at, side="right") - 1
        real = (self.grams[gram] == hashes[at]) & (at + self.q <= offsets[rows + 1])
        at, gram, rows = at[real], gram[real], rows[real]
        counts = self.count[gram]
        entry = np.repeat(self.first[gram] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        at, rows, item = np.repeat(at - offsets[rows], counts), np.repeat(rows, counts), self.item[entry]
        band = (at - self.place[entry] + _DIAGONALS) // (self.budget[item] + 1)
        bands, hits = np.unique(((rows * len(self.ids) + item) << 32) + band, return_counts=True)
        both = hits.copy()
        both[:-1] += np.where(np.diff(bands) == 1, hits[1:], 0)
        found: dict[tuple[int, int], int] = {}
        for key in bands[both >= self.least[(bands >> 32) % len(self.ids)]].tolist():
            row, item = divmod(key >> 32, len(self.ids))
            most = int(self.budget[item])
            low = (key & 0xFFFFFFFF) * (most + 1) - _DIAGONALS
            edits = banded_distance(self.passages[item], codes[offsets[row]:offsets[row + 1]],
                                    low - most, low + 3 * most + 1, most)
            if edits <= most:
                found[row, item] = min(edits, found.get((row, item), edits))
        return [(row, int(self.ids[item]), edits) for (row, item), edits in found.items()]


def passage_blocks(passages: DataFrame, limit: int = BLOCK_CHARACTERS) -> Iterator[pa.Table]:
    """The passages (``item_id``, ``text``) in tables of about ``limit`` characters, one at a time."""
    passages = passages.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    total = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // limit + 1
    for k in range(count):
        yield passages.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == k).toArrow()


def find_passages(documents: DataFrame, passages: DataFrame, q: int = GRAM,
                  edit_share: float = EDIT_SHARE) -> DataFrame:
    """``doc_id, item_id, edits``: every passage that a document holds with at most ``edit_share`` edits a character.

    Whole texts are searched. Passages of fewer than ``q`` characters are found unchanged and as whole words only. Null and
    empty texts and passages match nothing, and repeated rows give repeated
    results. A large set of passages is searched in blocks of bounded size, one pass over the documents each.
    """
    texts, found = documents.select(F.col("doc_id").cast("long"), "text"), None
    for block in passage_blocks(passages):
        index = documents.sparkSession.sparkContext.broadcast(
            PassageIndex(block["item_id"].to_pylist(), block["text"].combine_chunks(), q, edit_share))

        def run(batches, index=index):
            for batch in slices(batches, "text"):
                hits = index.value.search(batch["text"])
                rows, items, edits = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(edits, pa.int32())],
                    names=["doc_id", "item_id", "edits"])

        part = texts.mapInArrow(run, "doc_id long, item_id long, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def without_passages(documents: DataFrame, passages: DataFrame, **options) -> DataFrame:
    """The documents that hold none of the passages, with all their columns. Rows without ``doc_id`` stay."""
    leaks = find_passages(documents, passages, **options).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)
