"""Interviews at the same spot, against a comparison of all pairs of made-up positions."""

import json
import math
import random
from collections import defaultdict

import pytest

from surco import queries as q
from surco.plans.positions import interviews_at_same_spot

SCHEMA = "interview__id string, resultado int, resultadost int, geo_est string"
CENTRES = [(14.1, -87.2), (0.0, 180.0), (0.0, -180.0), (90.0, 12.0), (-90.0, 0.0), (89.9995, 170.0), (0.0, 0.0)]


def _metres(a, b):
    p, s = map(math.radians, a), map(math.radians, b)
    u, v = ([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)] for lat, lon in (p, s))
    return 2 * 6_371_000 * math.asin(min(1.0, math.dist(u, v) / 2))


def _text(lat, lon):
    return json.dumps({"Latitude": lat, "Longitude": str(lon)})


@pytest.mark.parametrize("within_m", [0.0, 100.0, 5000.0])
def test_neighbours(spark, within_m):
    rng = random.Random(5)
    rows, places = [], defaultdict(set)
    for n in range(400):
        lat, lon = rng.choice(CENTRES)
        if rng.random() < 0.7:
            lat = round(max(-90, min(90, lat + rng.uniform(-0.002, 0.002))), 6)
            lon = round((lon + rng.uniform(-0.002, 0.002) + 180) % 360 - 180, 6)
        i = f"i{rng.randrange(330)}"
        places[i].add((lat, lon))
        rows += [(i, 1, None, _text(lat, lon))] * rng.choice((1, 1, 2))
    rows += [("i0", 2, None, _text(14.1, -87.2)), ("sentinel", 1, 1, _text(-999999999, 1)), ("sentinel2", 1, 1, _text(-999999999, 1)),
             ("nothing", None, 1, None), ("half", 1, 1, '{"Latitude": 14.1}'), ("I1", 1, None, _text(40.0, 40.0))]
    expected = {}
    for i, own in places.items():
        near = [d for j, others in places.items() if j != i and (d := min(_metres(a, b) for a in own for b in others)) <= within_m + 1e-6]
        if near:
            expected[i] = (len(near), min(near))
    found = interviews_at_same_spot(spark.createDataFrame(rows, SCHEMA).repartition(5), within_m).collect()
    assert len(found) == len(expected) > 100
    for r in found:
        n, nearest = expected[r.interview__id]
        assert r.neighbours == n and r.nearest_m == pytest.approx(nearest, abs=1e-4)


def test_no_positions(spark):
    assert interviews_at_same_spot(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exports(spark, sf0001):
    found = q.interviews_at_same_spot(spark, sf0001)
    assert found.columns == ["interview__id", "neighbours", "nearest_m"]
    assert found.where("neighbours < 1 or nearest_m > 100").count() == 0
