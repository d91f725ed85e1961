"""Encoding and decoding text with a byte-level BPE vocabulary of the ``tokenizers`` library.

A text is cut into parts (a word with the space before it, a number, punctuation or white space), and each part starts
as one symbol for each byte. Neighbouring symbols merge in the order of the merge list, the leftmost pair first. The
symbols form a doubly linked list, and a priority queue holds the rank of each pair that can merge. A merge leaves
the entries of the pairs that it broke up in the queue; these are skipped when their turn comes. So a part of n bytes
takes about n log n steps, however long it is. Decoding joins the bytes of the vocabulary's entries.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from turnout.llm.batches import CodeCache, list_array, slices

#: The cut that byte-level vocabularies are made for: contractions, words, numbers, other signs, white space.
PARTS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pair of neighbouring symbols -> its place in the merge list.
Ranks = dict[tuple[int, int], int]
#: Parts whose ids each process remembers.
KNOWN_PARTS = 1_000_000


def byte_characters() -> dict[int, str]:
    """How vocabularies write each byte: printable Latin-1 characters stand for themselves, the rest follow from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def merge_symbols(symbols: list[int], ranks: Ranks, made: list[int]) -> list[int]:
    """Merge neighbours until no pair has a rank; the pair of rank r becomes the symbol ``made[r]``."""
    size, rank_of = len(symbols), ranks.get
    ids = [*symbols, -1]  # the last one stands for both ends of the list
    after, before = list(range(1, size + 2)), list(range(-1, size))
    queue = [rank * size + at for at, pair in enumerate(pairwise(symbols)) if (rank := rank_of(pair)) is not None]
    heapify(queue)
    while queue:
        rank, at = divmod(heappop(queue), size)
        right = after[at]
        if rank_of((ids[at], ids[right])) != rank:
            continue  # stale: one of the two has merged with another neighbour
        ids[at], ids[right] = made[rank], -1
        after[at] = right = after[right]
        before[right] = at
        left = before[at]
        if (rank := rank_of((ids[at], ids[right]))) is not None:
            heappush(queue, rank * size + at)
        if (rank := rank_of((ids[left], ids[at]))) is not None:
            heappush(queue, rank * size + left)
    return [i for i in ids if i >= 0]


class BytePairs:
    """The vocabulary and merge list of a tokenizer file.

    Encodes as ``encode(text, add_special_tokens=False)`` does without truncation and padding, and decodes as
    ``decode(ids, skip_special_tokens=False)``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
        if (model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
                or not cut.get("use_regex", True) or spec.get("normalizer") or model.get("ignore_merges") or model.get("dropout")
                or (spec.get("decoder") or {}).get("type") != "ByteLevel"
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
        vocabulary = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [vocabulary[a + b] for a, b in pairs]
        self.byte_ids = [vocabulary[character] for _, character in sorted(byte_characters().items())]
        self.added = {t["content"]: t["id"] for t in added}
        self._added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if added else None
        # Characters newer than Python's tables may count as letters there and not here, so the library cuts those texts.
        self._cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        bytes_of = {character: b for b, character in byte_characters().items()}
        entries = {**{i: piece for piece, i in vocabulary.items()}, **{i: piece for piece, i in self.added.items()}}
        self.pieces = np.full(max(entries) + 1, b"", dtype=object)
        for i, piece in entries.items():
            known = all(c in bytes_of for c in piece)
            self.pieces[i] = bytes(bytes_of[c] for c in piece) if known else piece.encode()
        self._codes = CodeCache(self._encode_part, KNOWN_PARTS)

    def _encode_part(self, part: str) -> bytes:
        return array("i", merge_symbols([self.byte_ids[b] for b in part.encode()], self.ranks, self.made)).tobytes()

    def _encode_run(self, text: str) -> bytes:
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            parts = [text[a:b] for _, (a, b) in self._cut(text)]
        else:
            parts = PARTS.findall(text)
        return b"".join(map(self._codes.__getitem__, parts))

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers. Names of added tokens in the text give their own ids."""
        out, start = [], 0
        for found in self._added.finditer(text) if self._added else ():
            out += [self._encode_run(text[start:found.start()]), array("i", [self.added[found.group()]]).tobytes()]
            start = found.end()
        return b"".join([*out, self._encode_run(text[start:])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``. Ids that the vocabulary lacks write nothing, and broken UTF-8 gives U+FFFD."""
        known = ids[(ids >= 0) & (ids < len(self.pieces))]
        return b"".join(self.pieces[known].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a tokenizer file, loaded once in each process."""
    return BytePairs(path)


def _add_columns(documents: DataFrame, keep: list[str] | None, made: list[StructField],
                 columns: Callable[[pa.RecordBatch], list[pa.Array]],
                 cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """``keep`` (all by default) of the columns of ``documents``, and the ones that ``columns`` makes of each batch."""
    names = [f.name for f in made]
    kept = [f for f in documents.schema if f.name not in names and (keep is None or f.name in keep)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in cut(batches):
            yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), *columns(part)],
                                             names=[*(f.name for f in kept), *names])

    return documents.mapInArrow(run, StructType([*kept, *made]))


def encode_documents(documents: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``documents`` (all by default) with ``token_ids`` and ``n_tokens`` of the whole ``text``.

    Null and empty texts have no tokens. Columns of ``documents`` that have the names of new ones are replaced.
    ``path`` must exist on every executor.
    """
    def columns(part: pa.RecordBatch) -> list[pa.Array]:
        encode = byte_pairs(path).encode
        codes = [encode(text) if text else b"" for text in part["text"].to_pylist()]
        lengths = np.array([len(c) // 4 for c in codes], dtype=np.int64)
        return [list_array(np.frombuffer(b"".join(codes), "<i4"), lengths), pa.array(lengths)]

    return _add_columns(documents, keep, [StructField("token_ids", ArrayType(IntegerType())),
                                          StructField("n_tokens", LongType())], columns,
                        lambda batches: slices(batches, "text", 1 << 22))


def decode_documents(documents: DataFrame, path: str, column: str = "decoded") -> DataFrame:
    """All columns of ``documents`` with the text that ``token_ids`` stand for; null ids give an empty text."""
    def columns(part: pa.RecordBatch) -> list[pa.Array]:
        decode = byte_pairs(path).decode
        return [pa.array([decode(x.values.to_numpy()) if x.is_valid else "" for x in part["token_ids"]], pa.string())]

    return _add_columns(documents, None, [StructField(column, StringType())], columns)
