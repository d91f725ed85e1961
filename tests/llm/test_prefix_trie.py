"""The trie of conversations against nested dictionaries. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from turnout.llm import prefix_trie as T
from turnout.llm.batches import storing


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    out = []
    for node, who in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        parent = min(members[node[:-1]]) if node else None
        ends = ",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(node))
        out.append((min(who), len(node), parent, len(who), sum(len(m) == len(node) + 1 for m in below), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return out


def test_trie_equals_brute_force(spark, table, monkeypatch):
    monkeypatch.setattr(T, "HOT_CHILDREN", 3)  # so that some parents are joined by broadcast
    rng = random.Random(7)
    conversations = {c * 40_000 - 80_000: [(rng.choice(["user", ""]), rng.choice(["a b", "a", ""])) for _ in range(rng.randrange(5))]
                     for c in range(60)}
    conversations[7] = [("user", "x")] * 300
    rows = [(c, i - 1 if i else None, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = table([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = table([(c,) for c in [*conversations, 7, None]], "conv_id long")
    trie = T.prefix_trie(turns, ids, storing(spark, "test-trie"))
    got = trie.nodes.join(T.end_digests(trie.ends), T.NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256").collect()
    key = repr
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(conversations), key=key)


def test_no_conversations(spark, table):
    trie = T.prefix_trie(table([], "conv_id long, turn long, role string, text string"), table([], "conv_id long"),
                         storing(spark, "test-trie"))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
