"""Hard negatives against a comparison of all pairs, and exact products of large numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surco.llm import hard_negatives
from surco.llm.hard_negatives import inner_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("size", [1, 200, 40_000, 1 << 28])
def test_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, r = rng.integers(-size, size, (7, 33)), rng.integers(-size // 2, size, (25, 33))
    assert (inner_products(a, r) == a @ r.T).all()
    assert inner_products(a, r[:0]).shape == (7, 0)


def plain(rows, anchors, positives=5, negatives=10):
    score = lambda x, y: sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(x, y))
    for i, vector, label in rows:
        if i in anchors:
            ordered = sorted((-score(vector, v), j, other) for j, v, other in rows)
            for s, j, _ in [o for o in ordered if o[2] == label and o[1] != i][:positives]:
                near = [o for o in ordered if o[2] != label and 30 * -s <= 100 * -o[0] <= 90 * -s][:negatives]
                yield from ((i, j, n, o[1], -s, -o[0]) for n, o in enumerate(near, 1))


def test_negatives_match_all_pairs(spark, monkeypatch):
    """Few directions, so that many scores are equal; small blocks; odd rows that take no part."""
    for name, value in {"ANCHOR_ROWS": 4, "CANDIDATE_ROWS": 50, "LEAST_ROWS": 8}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-1, 4, 6) / 4).tolist(), int(rng.integers(3))) for i in range(300)]
    odd = [(901, None, 1), (902, [1.0, None], 1), (903, [math.nan] * 6, 1), (904, [math.inf] * 6, 1), (905, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, rows[10], rows[20]]], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = list(plain(rows, range(0, 300, 10)))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 500


def test_tables_without_pairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(0, [0.5], 1, ""), (1, [0.5], 2, "")], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") == 0).count() == mine_hard_negatives(one, F.col("vec_id") == 0).count() == 0
