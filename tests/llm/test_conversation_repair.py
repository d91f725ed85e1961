"""Conversation repair against trying all edits. All turns are made up."""

from __future__ import annotations

import itertools
import random
import re

from turnout.llm.batches import storing
from turnout.llm.conversation_repair import best_repair, repair_conversations, repaired_order

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: str) -> tuple[int, str]:
    """All ways to edit each turn and to insert up to two turns in each gap."""
    choices = [("", "", 0), ("I", "u", 3), ("I", "a", 3), ("II", "ua", 6), ("II", "au", 6)]
    options = [choices]
    for t in turns:
        late = 3 if t.isupper() else 0
        kept = [("K", t.lower(), late), ("R", "u", 3 + late), ("R", "a", 3 + late)] if t != "x" else []
        options += [[("D", "", 4), *kept], choices]
    found = []
    for edits in itertools.product(*options):
        if SOUND.fullmatch("".join(e[1] for e in edits)):
            found.append((sum(e[2] for e in edits), "".join(e[0] for e in edits)))
    return min(found)


def test_repairs_equal_trying_all_edits():
    rng = random.Random(1)
    cases = ["", "x", "s", "u", "a", "o", "S"] + ["".join(rng.choice("ssuuaaoxSUAO") for _ in range(3)) for _ in range(40)]
    for turns in cases:
        assert best_repair(turns) == cheapest(turns), turns


def test_blocks_change_nothing():
    rng = random.Random(2)
    for _ in range(300):
        turns = "".join(rng.choice("suauauaoxSUA") for _ in range(rng.randrange(1, 60)))
        want = best_repair(turns)
        assert best_repair(turns, block=rng.choice((1, 2, 7))) == want
        places, roles = repaired_order(turns, want[1])
        after = "".join(r[0] if r else turns[p - 1].lower() for p, r in zip(places, roles, strict=True))
        assert SOUND.fullmatch(after)
    cost, audit = best_repair("ua" * 50_000 + "x")
    assert (cost, len(audit)) == (4, 100_001)


def test_faults_and_repaired_turns(spark, table):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello "), (1, 3, "assistant", "Hello "),
        (1, None, "user", " \n"), (1, 9, "user", "Bye!\n"),
        (2, 5, "assistant", "Yes."), (2, 5, None, "Who?"),
        (3, None, None, None), (None, 1, "user", "Lost."),
    ]
    turns = table([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    found = repair_conversations(turns, storing(spark, "test-repair"))
    report = {r.conv_id: tuple(r)[1:] for r in found.report.collect()}
    # Blank turn out, truncated answer kept, its copy out, an answer to the last turn added.
    assert report[1] == (6, 1, 1, 1, 2, 4 + 3 + 4 + 3, "DKKKDKI")
    assert report[2] == (0, 0, 0, 0, 1, 3, "RK") and report[3] == (0, 1, 0, 0, 0, 4, "D") and set(report) == {1, 2, 3}
    after = [(r.conv_id, r.role, r.text) for r in found.turns.orderBy("conv_id", "position").collect()]
    assert after == [(1, "system", "Be brief."), (1, "user", "Hi."), (1, "assistant", "Hello "), (1, "user", "Bye!\n"),
                     (1, "assistant", ""), (2, "user", "Who?"), (2, "assistant", "Yes.")]


def test_no_turns(spark, table):
    none = repair_conversations(table([], "conv_id long, turn long, role string, text string"), storing(spark, "test-repair"))
    assert none.report.count() == 0 and none.turns.count() == 0
