"""Repairing the turn structure of damaged conversations by their lightest derivation.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn. A repair
edits a conversation's turns from first to last: it keeps, relabels or deletes each turn and may insert empty ones. An
item says how many turns are done and which role came last. Each edit derives one item from another; it adds its price to
the cost and its initial to the audit, so a derived item never comes before the one it stems from. An agenda pops items by
(cost, audit) and finalises each item the first time it is popped. The first goal item popped is the best repair.

Long conversations run through the agenda in blocks. Between blocks the ranks of the four possible audits stand for the
audits themselves, so that time and memory grow with the number of turns and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.ordered import fold_in_order

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Last role (or none) -> the roles that may follow.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
#: The only role that an edit may give to a turn after the last one.
MADE = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL_ROLES = {"u": "user", "a": "assistant"}
BLOCK_TURNS = 256
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _edits(turn: str, last: str) -> list[tuple[int, str, str]]:
    """``(price, initial, role)`` of the edits that a turn allows after the role ``last``."""
    found = [(DELETE, "D", last)]
    if turn != "x":
        more = TRUNCATED if turn.isupper() else 0
        found.append((RELABEL + more, "R", MADE[last]))
        if turn.lower() in FOLLOWERS[last]:
            found.append((more, "K", turn.lower()))
    return found


def _run_agenda(turns: str, starts: dict[str, tuple[int, str]], to_goal: bool) -> dict[str, tuple[int, str]]:
    """The best (cost, audit) for each last role after ``turns``; with ``to_goal`` only that of the best complete end."""
    agenda = [(cost, audit, 0, last) for last, (cost, audit) in starts.items()]
    heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, audit, done, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(turns):
            if not to_goal:
                ends[last] = cost, audit
                continue
            if last in COMPLETE:
                return {last: (cost, audit)}
        heappush(agenda, (cost + INSERT, audit + "I", done, MADE[last]))
        if done < len(turns):
            for price, initial, role in _edits(turns[done], last):
                heappush(agenda, (cost + price, audit + initial, done + 1, role))
    return ends


@lru_cache(maxsize=100_000)
def _short_repair(turns: str) -> tuple[int, str]:
    return next(iter(_run_agenda(turns, {"": (0, "")}, True).values()))


def best_repair(turns: str, block: int = BLOCK_TURNS) -> tuple[int, str]:
    """``(cost, audit)`` of the cheapest repair; of equally cheap ones, the audit that is least as ASCII text.

    ``turns`` has a character for each turn: the initial of its role, or ``o`` for roles other than system, user and
    assistant; in upper case if its text is cut off; ``x`` if the turn must go.
    """
    if len(turns) <= block:
        return _short_repair(turns)
    starts, steps = {"": (0, "0")}, []
    names = {"0": ""}
    for at in range(0, len(turns), block):
        ends = _run_agenda(turns[at:at + block], starts, at + block >= len(turns))
        steps.append({last: (names[audit[0]], audit[1:]) for last, (_, audit) in ends.items()})
        # No audit begins another one here, since all end with the edit of the same turn. So their ranks order them.
        names = {str(rank): last for rank, last in enumerate(sorted(ends, key=lambda k: ends[k][1]))}
        starts = {last: (ends[last][0], rank) for rank, last in names.items()}
    (last, (cost, _)), = ends.items()
    parts = []
    for step in reversed(steps):
        last, part = step[last]
        parts.append(part)
    return cost, "".join(reversed(parts))


def repaired_order(turns: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn after the repair its place before (null: inserted) and its new role (null: unchanged)."""
    places, roles, place, last = [], [], 0, ""
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            places.append(None if edit == "I" else place)
            roles.append(None if edit == "K" else FULL_ROLES[MADE[last]])
            last = turns[place - 1].lower() if edit == "K" else MADE[last]
    return places, roles


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn after the repair."""

    report: DataFrame
    turns: DataFrame


def _faults(turns: DataFrame) -> DataFrame:
    """Turns with their place, their first fault and the character that stands for them in a repair."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                                     role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before = F.lag(F.left("role", F.lit(1))).over(in_order)
    rows = rows.select("*", F.row_number().over(in_order).cast("long").alias("place"), before.alias("before"),
                       F.coalesce(~F.lag("turn").over(in_order).eqNullSafe(F.col("turn")), F.lit(True)).alias("new_turn"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(again, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = rows.withColumn("fault", fault)
    return rows.select(
        "*", F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), "x").otherwise(known).alias("code"),
        F.coalesce(~F.concat("before", initial).isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def repair_conversations(turns: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> Repair:
    """Find the faults of conversations (``conv_id, turn, role, text``) and repair them.

    The turns of a conversation are taken by ``turn``, nulls first, then by role and text. A turn's first fault counts: it is
    blank, or repeats the role and text of an earlier one, or is truncated (its last character other than white space is
    none of ``.!?``). Blank and repeated turns are deleted; a truncated one may stay at a price. Null roles and texts count
    as empty, rows without ``conv_id`` are left out, and other columns are ignored.

    ``report``: ``conv_id``, ``gaps`` in the numbers of turns, counts of ``blank``, ``duplicate`` and ``truncated`` turns and
    of ``illegal`` neighbours, and the repair's ``cost`` and ``audit`` (initials of Keep, Relabel, Delete and Insert).
    ``turns``: ``conv_id, position, role, text``. ``store(name, df)`` writes a table to shared storage and reads it back.
    """
    rows = store("turns", _faults(turns))

    def finish(codes: bytearray) -> tuple:
        text = codes.decode()
        cost, audit = best_repair(text)
        return cost, audit, *repaired_order(text, audit)

    def add(codes: bytearray, batch: pa.RecordBatch) -> None:
        codes.extend(pc.binary_join(pa.array([batch["code"].to_pylist()]), "")[0].as_py().encode())

    plans = store("plans", fold_in_order(
        rows.select("conv_id", "place", "code"), ["conv_id"], ["place"],
        "cost long, audit string, places array<long>, roles array<string>", bytearray, add, finish))
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn") & F.col("turn").isNotNull()),
                   F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    edits = plans.select("conv_id", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "edit")).select(
        "conv_id", "position", F.col("edit.places").alias("place"), F.col("edit.roles").alias("new_role"))
    repaired = edits.join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(counts.join(plans.select("conv_id", "cost", "audit"), "conv_id"), repaired)
