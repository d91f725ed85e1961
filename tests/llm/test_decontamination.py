"""Benchmark passages of all lengths against a plain search. All texts are made up."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from turnout.llm.decontamination import PassageIndex


def plain(text: str | None) -> str:
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def least_edits(passage: str, text: str) -> int:
    """Fewest edits between the passage and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_of_every_length_equal_a_plain_search():
    rng = random.Random(8)

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("abcd") for _ in range(rng.randrange(1, 5))) for _ in range(n))

    passages = [words(n)[:length] for n in (1, 2, 4, 9, 20) for length in (1, 2, 5, 11, 12, 30, 80)] + ["", " . ", "É-x", "É x!"]
    texts = [None, "", "a", "É, x", "xÉ x"]
    for _ in range(150):
        copied = list(rng.choice(passages))
        if len(copied) > 25 and rng.random() < 0.5:
            copied[rng.randrange(len(copied))] = rng.choice("abcd")
        texts.append(f"{words(3)}{rng.choice([' ', '. ', ''])}{''.join(copied)}{rng.choice([' ', '', ', '])}{words(2)}")
    index = PassageIndex(list(range(len(passages))), pa.array(passages))
    want = set()
    for row, text in enumerate(map(plain, texts)):
        for item, passage in enumerate(map(plain, passages)):
            if 0 < len(passage) < index.q and f" {passage} " in f" {text} ":
                want.add((row, item, 0))
            elif len(passage) >= index.q:
                edits = least_edits(passage, text)
                if edits <= min(int(len(passage) * 0.05), (len(passage) - index.q) // index.q):
                    want.add((row, item, edits))
    found = index.search(pa.array(texts))
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 200


def test_a_very_long_text_and_passage():
    rng = random.Random(9)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(30_000))
    text = "x" * 1_500_000 + " " + passage[:15_000] + "z" + passage[15_000:] + " y"
    assert PassageIndex([5], pa.array([passage])).search(pa.array(["short", text])) == [(1, 5, 1)]
