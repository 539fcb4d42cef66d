"""Which keys differ between two versions of a table."""

import pytest

from surco.plans.corrections import changed_keys

SCHEMA = "a int, b int, label string, row_key string, reasons array<string>"


@pytest.fixture
def changes(spark):
    """Compares two lists of rows; the flags of each key that differs."""

    def compare(before, after):
        found = changed_keys(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA)).collect()
        assert len({r.row_key for r in found}) == len(found)
        return {r.row_key: (r.was_stored, r.is_stored, r.stored_differ) for r in found}

    return compare


def test_versions_are_compared_as_multisets(changes):
    row = lambda key, a=1, b=2, label="x", reasons=(): (a, b, label, key, list(reasons))
    same = [row("order", 1), row("order", 2), row("nulls", None, None, None), row(None), row(None)]
    before = [*same, row("gone"), row("edited"), row("copies"), row("copies"), row("swapped"), row("swapped", 2, 1),
              row("null moved", None, 5), row("null to text", label=None), row("refused now"), row("other reason", reasons=["overflow"])]
    after = [*same[::-1], row("new"), row("edited", 3), row("copies"), row("swapped", 2, 2), row("swapped", 1, 1),
             row("null moved", 5, None), row("null to text", label=""), row("refused now", reasons=["too_long"]), row("other reason", reasons=["too_long"])]
    assert changes(before, after) == {
        "gone": (True, False, True), "new": (False, True, True), "edited": (True, True, True), "copies": (True, True, True),
        "swapped": (True, True, True), "null moved": (True, True, True), "null to text": (True, True, True),
        "refused now": (True, False, True), "other reason": (False, False, False)}
    assert changes(before, before) == {} and changes([], []) == {}
    assert changes([row(None)], [row(None), row(None)]) == {None: (True, True, True)}


def test_a_comparison_gathers_keys_not_rows(spark):
    rows = spark.createDataFrame([(1, 2, "x", "k", [])], SCHEMA)
    plan = changed_keys(rows, rows)._jdf.queryExecution().executedPlan().toString()
    grouped = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "keys=[" in line]
    assert grouped and all(keys.startswith("row_key#") and "," not in keys for keys in grouped)
