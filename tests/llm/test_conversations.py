"""Conversation repair against all possible edits, and on odd rows.  All turns are made up for the tests."""

import random
import re

import pytest

from surco.llm.conversations import Turn, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def all_edits(turns):
    """The least (cost, initials) of all ways to edit a few turns."""
    best = [(4 * len(turns), "D" * len(turns))]

    def go(at, roles, cost, audit):
        if cost > best[0][0]:
            return
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit))
        for speaker in "ua":
            go(at, roles + speaker, cost + 3, audit + "I")
        if at < len(turns):
            initial, must_go, cut_off = turns[at]
            go(at + 1, roles, cost + 4, audit + "D")
            if not must_go:
                go(at + 1, roles + (initial or "?"), cost + 3 * cut_off, audit + "K")
                for speaker in "ua":
                    go(at + 1, roles + speaker, cost + 3 + 3 * cut_off, audit + "R")

    go(0, "", 0, "")
    return best[0]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(400):
        turns = tuple(Turn(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.random() < 0.2, False) for _ in range(rng.randint(0, 5)))
        turns = tuple(t._replace(cut_off=not t.must_go and rng.random() < 0.3) for t in turns)
        assert cheapest_edits(turns) == all_edits(turns)


def test_long_conversations_take_time_in_proportion():
    cost, audit = cheapest_edits((Turn("u", False, False),) * 20_001)
    assert (cost, len(audit)) == (3 * 10_001, 20_002)


@pytest.mark.parametrize("rows, expected", [
    ([(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!")], (0, 0, 0, 0, 0, 0, "KKK", "system user assistant")),
    ([(1, "user", "Hello?"), (1, "user", "Hello?"), (4, "assistant", "Hi")], (2, 0, 1, 1, 1, 7, "KDK", "user assistant")),
    ([(2, "assistant", "B."), (None, "user", "A.")], (0, 0, 0, 0, 0, 0, "KK", "user assistant")),
    ([(0, None, None), (1, "user", " \n")], (0, 2, 0, 0, 1, 8, "DD", "")),
    ([(None, "user", "A. ")], (0, 0, 0, 0, 0, 3, "KI", "user assistant"))])
def test_faults_and_repairs(spark, rows, expected):
    row = repair_conversations(spark.createDataFrame([(7, *r, "kept out") for r in rows], SCHEMA)).first()
    *found, turns = row[1:]
    assert (row.conv_id, *found, " ".join(t.role for t in turns)) == (7, *expected)


def test_odd_tables(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, 0, "user", "x" * 100_000 + "."), (None, 1, "assistant", "Yes."), (3, 1, "assistant", "No.")]
    found = {r.conv_id: r.audit for r in repair_conversations(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()}
    assert found == {None: "KK", 3: "IK"}
