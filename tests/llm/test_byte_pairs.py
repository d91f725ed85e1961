"""Byte-pair ids against the tokenizers library. All texts are made up."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from turnout.llm import byte_pairs

TEXTS = [None, "", " ", "  Two  spaces\n\n\tand tabs ", "It's we'll 12½ °C; naïve 世界 🙂", "new letter ՘ a", "\x00\x85 \x1f",
         "quotes <|endoftext|> and<|endoftext|><|endoftext|>", "x" * 200_000, "ab " * 50_000, "the end ", "the end ", "a　b"]


@pytest.fixture(scope="module")
def path(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json"


def test_ids_and_texts_equal_the_library(spark, table, path):
    rng, library = random.Random(3), Tokenizer.from_file(path)
    texts = TEXTS + ["".join(rng.choice("aaabeelnoost  .'1é世\n🙂") for _ in range(40)) for _ in range(500)]
    docs = table([(i % 500, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids, (r.text or "")[:80]
        assert r.n_tokens == len(r.token_ids) and r.decoded == (r.text or "")


def test_empty_table_and_null_ids(table, path):
    assert byte_pairs.encode_documents(table([], "doc_id long, text string"), path).count() == 0
    ids = table([(1, None), (2, []), (3, [50256, -1, 70000])], "doc_id long, token_ids array<int>")
    assert [r.decoded for r in byte_pairs.decode_documents(ids, path).orderBy("doc_id").collect()] == ["", "", "<|endoftext|>"]


def test_broken_ids_decode_as_the_library_does(path):
    rng, library, pairs = random.Random(4), Tokenizer.from_file(path), byte_pairs.BytePairs(path)
    for _ in range(1000):
        ids = [rng.randrange(50257) for _ in range(5)]
        assert pairs.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_merge_order_equals_a_plain_search():
    """The queue gives what repeatedly merging the leftmost pair of the lowest rank gives."""
    rng = random.Random(5)
    for _ in range(500):
        ranks = {}
        for rank in range(12):
            ranks.setdefault((rng.randrange(3 + rank), rng.randrange(3 + rank)), rank)
        symbols = [rng.randrange(3) for _ in range(rng.randrange(12))]
        got, want = byte_pairs.merge_symbols(symbols, ranks, list(range(3, 15))), list(symbols)
        while found := [(ranks[p], i) for i, p in enumerate(pairwise(want)) if p in ranks]:
            rank, i = min(found)
            want[i:i + 2] = [3 + rank]
        assert got == want


def test_other_tokenizers_are_refused(tokenizers):
    with pytest.raises(ValueError, match="plain byte-level"):
        byte_pairs.BytePairs(f"{tokenizers}/word_bpe_49k.json")
