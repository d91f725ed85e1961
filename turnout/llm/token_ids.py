"""Token ids of whole texts under a byte-level BPE tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

from turnout.llm.batches import CodeCache

_SPACE_BEFORE_SPACE = re.compile(r" \s")
_BEFORE_WORD = re.compile(r" (?=\S)")
#: How byte-level tokenizers cut a text, exact for ASCII characters and letters of any script.
_PLAIN_PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_WITHOUT_ASCII = dict.fromkeys(c for c in range(128) if not 28 <= c <= 31)
#: Byte-level tokenizers write each byte as a printable character: itself, or the next free one from U+0100 up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def _codes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class TokenEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, several times faster.

    The tokenizer always begins a new part at a space that is followed by something else than white space. So a text
    is cut there, and the ids of each piece are remembered. Texts that hold the name of a special token, which has an id
    of its own, go through the library's call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before = spec.get("pre_tokenizer") or {}
        self.by_piece = (spec.get("normalizer") is None and before.get("type") == "ByteLevel"
                         and not before.get("add_prefix_space") and before.get("use_regex", True)
                         and not any(not t["special"] for t in spec.get("added_tokens", ())))
        self.special = [t["content"] for t in spec.get("added_tokens", ())]
        self._split, self._merge = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self._parts = CodeCache(self._encode_part)
        self._words = CodeCache(self._encode_word)

    def _encode_part(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            part = part.replace(" ", "\u0120")
        else:
            part = part.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return _codes([t.id for t in self._merge(part)])

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word with a space before it."""
        return self._encode_part(" " + word) if word.isalpha() else self._encode_piece(" " + word)

    def _encode_piece(self, piece: str) -> bytes:
        other = piece.translate(_WITHOUT_ASCII)
        if not other or other.isalpha():
            parts = _PLAIN_PARTS.findall(piece)
        else:
            parts = [piece[a:b] for _, (a, b) in self._split(piece)]
        return b"".join([self._words[p[1:]] if p[0] == " " and p[1:].isalpha() else self._parts[p] for p in parts])

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers, little-endian on little-endian machines."""
        if not self.by_piece or any(name in text for name in self.special):
            return _codes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if not text:
            return b""
        words = _BEFORE_WORD.split(text) if _SPACE_BEFORE_SPACE.search(text) or text[-1] == " " else text.split(" ")
        return self._encode_piece(words[0]) + b"".join(map(self._words.__getitem__, words[1:]))


@lru_cache(maxsize=2)
def token_encoder(path: str) -> TokenEncoder:
    """The encoder of a tokenizer file, loaded once in each process."""
    return TokenEncoder(path)
