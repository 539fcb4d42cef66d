"""Repair conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation starts with at most one system turn; then user and assistant speak in
turn, and the assistant has the last word.  Of all edits that lead there, depth-first
branch and bound finds the cheapest: bounds say what the rest of a conversation costs at
least, and of several ways to the same place only the cheapest goes on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
SPEAKERS = {"u": "user", "a": "assistant"}
LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

FOUND = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "turns array<struct<role: string, text: string>>")


class Turn(NamedTuple):
    """What the search knows of a turn: its role's initial, whether it must go, and whether it was cut off."""

    initial: str
    must_go: bool
    cut_off: bool


def follows(before: str, initial: str) -> bool:
    """Whether a turn may stand after another one; before the first turn stands nothing."""
    return initial == speaker(before) or (initial, before) == ("s", "")


def speaker(before: str) -> str:
    return "a" if before == "u" else "u"


def ways(turn: Turn, before: str) -> list[tuple[str, int, str]]:
    """Edits of a turn in alphabetical order: initial, cost, and the role that then stands last."""
    out = [("D", DELETE, before)]
    if not turn.must_go:
        cost = CUT_OFF * turn.cut_off
        if follows(before, turn.initial):
            out.append(("K", cost, turn.initial))
        out.append(("R", cost + RENAME, speaker(before)))
    return out


def least_costs(turns: tuple[Turn, ...]) -> list[dict[str, int]]:
    """What the turns from each place on cost at least, by the role that stands before them."""
    costs = [{"": 0, "a": 0, "u": INSERT, "s": 2 * INSERT}]
    for turn in reversed(turns):
        edit = {before: min(cost + costs[-1][last] for _, cost, last in ways(turn, before)) for before in costs[0]}
        costs.append({b: min(edit[b], INSERT + edit[speaker(b)], 2 * INSERT + edit[speaker(speaker(b))]) for b in edit})
    return costs[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """The least cost, and the initials of the edits: delete, insert, keep, rename.

    Edits are tried in the order of the alphabet, so that of equally cheap ones the search meets
    the first before the others, and leaves a way as soon as it can't be cheaper than one it knows.
    """
    least = least_costs(turns)
    best: tuple = (least[0][""] + 1, None)
    known: dict[tuple[int, str], int] = {}
    stack: list[tuple] = [(0, "", 0, None)]
    while stack:
        at, before, cost, edits = stack.pop()
        if cost + least[at][before] >= best[0] or cost >= known.get((at, before), cost + 1):
            continue
        known[at, before] = cost
        if at == len(turns) and before in ("", "a"):
            best = (cost, edits)
            continue
        further = [(at + 1, last, cost + more, (edits, edit)) for edit, more, last in (ways(turns[at], before) if at < len(turns) else ())]
        further.insert(1, (at, speaker(before), cost + INSERT, (edits, "I")))
        stack.extend(reversed(further))
    cost, edits = best
    audit = []
    while edits:
        edits, edit = edits
        audit.append(edit)
    return cost, "".join(reversed(audit))


def edited(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns that the edits leave."""
    out, left, before = [], iter(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = SPEAKERS[speaker(before)]
        out.append({"role": role, "text": text})
        before = role[:1]
    return out


def repaired(numbers: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    """The columns of ``FOUND`` for the turns of one conversation in order."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        last = LAST_CHARACTER.search(text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(x.initial + y.initial not in ("su", "ua", "au") for x, y in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(tuple(turns))
    return gaps, *faults.values(), illegal, cost, audit, edited(rows, audit)


def repair_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each conversation: its id, the columns of ``FOUND``, and in ``turns`` the repaired conversation.

    Turns are taken by number, those without one first; rows that share a number by role and
    text.  Each counts under its first fault: ``blank`` without any character but white space,
    ``duplicate`` if role and text came before, ``truncated`` if the last character other than
    white space ends no sentence.  ``gaps`` are numbers left out, ``illegal`` neighbours that may
    not follow each other.  Keeping a turn is free, renaming its speaker costs 3, deleting it 4,
    inserting an empty one 3; what is truncated and stays costs 3 more, and blank and duplicate turns must go.
    ``audit`` has the initials of the cheapest edits, of equally cheap ones the first by alphabet.

    Null roles and texts count as one blank.  Rows without an id are one conversation.  An empty
    table gives no rows, and other columns are left out.  A conversation is repaired in one piece.
    """
    turn = F.struct(F.col(turn_column).cast("long").alias("number"), F.coalesce(F.col(role_column).cast("string"), F.lit(" ")).alias("role"),
                    F.coalesce(F.col(text_column).cast("string"), F.lit(" ")).alias("text"))
    whole = rows.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    names = ["id", *re.findall(r"(\w+) (?:long|string|array)", FOUND)]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        for batch in batches:
            found = []
            for turns in batch.column(1):
                numbers, roles, texts = (turns.values.field(i).to_pylist() for i in range(3))
                found.append(repaired(numbers, list(zip(roles, texts))))
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return whole.mapInArrow(repair, f"id {whole.schema['id'].dataType.simpleString()}, {FOUND}").withColumnRenamed("id", id_column)
