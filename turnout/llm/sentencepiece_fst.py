"""SentencePiece encoding and decoding as a shortest path through a weighted finite-state transducer.

The transducer is compiled from a BPE model file:

* the normaliser writes white space as U+2581, with one in front of the text where the model asks for it;
* each piece is an arc that reads its characters and writes its id;
* a character without a piece reads as its UTF-8 bytes, each with an arc of its own (byte fallback).

A state is a position in the text with the piece that led there. An arc from piece a to piece b weighs 0 if merging
the characters of "ab" by the model's scores ends in a and b, and infinity if a merge crosses the border. BPE output is
the one sequence in which no merge crosses a border, so exactly one path has a finite weight, and this path is the
encoding. Composition with the text is lazy: states are made as the search reaches them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from turnout.llm.batches import CodeCache, list_array, slices

SPACE = "▁"
_NEVER = float("-inf")
_RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceTransducer:
    """The compiled transducer of one SentencePiece BPE model.

    ``pieces`` maps each piece's text to its id and ``scores`` each id to its merge score. ``byte_ids`` holds the ids of
    the 256 byte pieces.
    """

    def __init__(self, pieces: dict[str, int], scores: list[float], byte_ids: list[int], dummy_prefix: bool = True):
        self.ids, self.byte_ids, self.dummy_prefix = pieces, byte_ids, dummy_prefix
        self._merge_scores = {text: scores[i] for text, i in pieces.items()}
        #: The length of the longest piece that begins with these three characters.
        self._longest: dict[str, int] = {}
        for piece in pieces:
            if len(piece) > 2:
                self._longest[piece[:3]] = max(len(piece), self._longest.get(piece[:3], 0))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces with white space after other characters are not supported")
        self._arcs: dict[tuple[str, str], bool] = {}
        self.surfaces = np.full(len(scores), b"", dtype=object)
        for text, i in pieces.items():
            self.surfaces[i] = text.replace(SPACE, " ").encode()
        for b, i in enumerate(byte_ids):
            self.surfaces[i] = bytes([b])
        letters = "".join(sorted({c for piece in pieces for c in piece if c.isalpha()}))
        mixed = {c for piece in pieces if any(x.isalpha() for x in piece) for c in piece.lstrip(SPACE) if not c.isalpha()}
        #: Characters that share no piece with a letter; no merge crosses the border between one of them and a letter.
        apart = re.escape("".join(chr(c) for c in range(128) if not chr(c).isalpha() and chr(c) not in mixed))
        self._borders = re.compile(f"(?<=[{apart}])(?=[{re.escape(letters)}])|(?<=[{re.escape(letters)}])(?=[{apart}])")
        self._parts = CodeCache(self._encode_part)
        self._words = CodeCache(lambda word: self._encode_run(SPACE + word))

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """Compile the model file at ``path``; it must hold a BPE model with identity normalisation."""
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only BPE models that keep the text as it is can be compiled")
        pieces = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == p.NORMAL}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls(pieces, [p.score for p in spec.pieces], byte_ids, rules.add_dummy_prefix)

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text: the best-scored pair first, the leftmost of equals."""
        parts, score = list(text), self._merge_scores.get
        pairs = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) > _NEVER:
            k = pairs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = score(parts[k - 1] + parts[k], _NEVER)
            if k < len(pairs):
                pairs[k] = score(parts[k] + parts[k + 1], _NEVER)
        return parts

    def _finite(self, before: str, piece: str) -> bool:
        """Whether the arc for ``piece`` has a finite weight in the state that ``before`` led to."""
        if len(self._arcs) > 400_000:
            self._arcs.clear()
        found = self._arcs[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def shortest_path(self, text: str) -> list[str]:
        """The pieces on the path of finite weight, by depth-first search; dead ends are met once."""
        ids, known, longest, n = self.ids, self._arcs.get, self._longest.get, len(text)
        path: list[str] = []
        ends: list[int] = [min(longest(text[:3], 2), n)]  # for each state on the path, the end of the next arc to try
        at, before, dead = 0, "", set()
        while at < n:
            for end in range(ends[-1], at, -1):
                piece = text[at:end]
                if piece in ids or end == at + 1:
                    finite = known((before, piece))
                    if (self._finite(before, piece) if finite is None else finite) and (at, piece) not in dead:
                        ends[-1] = end - 1
                        path.append(piece)
                        at, before = end, piece
                        ends.append(min(at + longest(text[at:at + 3], 2), n))
                        break
            else:
                ends.pop()
                dead.add((at - len(before), before))
                at -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def _encode_run(self, text: str) -> bytes:
        parts = self._borders.split(text)
        if len(parts) == 1:
            return self._encode_part(text)
        return b"".join([self._words[p[1:]] if p[0] == SPACE and p[1:].isalpha() else self._parts[p] for p in parts])

    def _encode_part(self, text: str) -> bytes:
        out: list[int] = []
        for piece in self.shortest_path(text):
            found = self.ids.get(piece)
            out.extend([found] if found is not None else [self.byte_ids[b] for b in piece.encode()])
        return array("i", out).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers.

        No piece has white space after other characters, so no merge crosses into a new run of white space, and each
        word is composed alone.
        """
        if not text:
            return b""
        text = text.replace(" ", SPACE)
        if self.dummy_prefix:
            text = SPACE + text
        if SPACE * 2 in text or text[0] != SPACE or text[-1] == SPACE:
            return b"".join(map(self._encode_run, _RUNS.findall(text)))
        return b"".join(map(self._words.__getitem__, text[1:].split(SPACE)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; ids without a surface write nothing, and broken UTF-8 gives U+FFFD."""
        known = ids[(ids >= 0) & (ids < len(self.surfaces))]
        text = b"".join(self.surfaces[known].tolist()).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def transducer(path: str) -> PieceTransducer:
    """The transducer of a model file, compiled once in each process."""
    return PieceTransducer.load(path)


def _kept(documents: DataFrame, *made: str) -> list[StructField]:
    return [f for f in documents.schema if f.name not in made]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """All columns of ``documents`` with ``token_ids`` and ``n_tokens`` of the whole ``text``.

    Null and empty texts have no tokens. ``model_path`` must exist on every executor.
    """
    kept = _kept(documents, "token_ids", "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = transducer(model_path).encode
        for batch in slices(batches, "text", 1 << 22):
            codes = [encode(text) if text else b"" for text in batch["text"].to_pylist()]
            lengths = np.array([len(c) // 4 for c in codes], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), list_array(np.frombuffer(b"".join(codes), "<i4"), lengths),
                 pa.array(lengths, pa.int32())], names=[*(f.name for f in kept), "token_ids", "n_tokens"])

    return documents.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, StructType(
        [*kept, StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", IntegerType())]))


def decode_documents(documents: DataFrame, model_path: str, column: str = "decoded") -> DataFrame:
    """All columns of ``documents`` with the text that ``token_ids`` stand for; null ids give an empty text."""
    kept = _kept(documents, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = transducer(model_path).decode
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [decode(x.values.to_numpy()) if x.is_valid else "" for x in part["token_ids"]]
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), pa.array(texts, pa.string())],
                                                 names=[*(f.name for f in kept), column])

    return documents.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(
        run, StructType([*kept, StructField(column, StringType())]))
