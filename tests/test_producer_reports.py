"""Plans followed into the next year, and publishable areas, against plain Python over made-up tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from surco import queries as q
from surco.plans.producer_reports import plans_against_outcomes, publishable_area_table

SOWING = "IdPortada string, IdGrano int, IdDeptoexp int, IdMuniexp int, Area decimal(10,2)"


def _withheld(producers: dict, least: int) -> set:
    """Municipalities of one crop and department to withhold, taken one by one."""
    out = {m for m, who in producers.items() if len(who) < least}
    while out and len(set().union(*(producers[m] for m in out))) < least and len(out) < len(producers):
        out.add(min((len(who), m) for m, who in producers.items() if m not in out)[1])
    return out


@pytest.mark.parametrize("least", [2, 3, 5])
def test_withheld_areas(spark, least):
    rng = random.Random(least)
    headers = [(f"i{n}", rng.randrange(60)) for n in range(150)]
    sowing = [(f"i{rng.randrange(150)}", crop, dept, 10 * dept + int(rng.triangular(0, 9, 0)), Decimal(rng.randrange(1, 900)) / 100)
              for crop in (1, 2) for dept in range(8) for _ in range(rng.choice((2, 8, 30)))]
    folio, cells, area = dict(headers), defaultdict(lambda: defaultdict(set)), defaultdict(Decimal)
    for i, crop, dept, muni, a in sowing:
        cells[crop, dept][muni].add(folio[i])
        area[crop, dept, muni] += a
        area[crop, dept, None] += a
    expected = {}
    for (crop, dept), producers in cells.items():
        hidden = _withheld(producers, least)
        expected |= {(crop, dept, m): m in hidden for m in producers}
        expected[crop, dept, None] = len(set().union(*producers.values())) < least
    rows = publishable_area_table(spark.createDataFrame(sowing, SOWING), spark.createDataFrame(headers, "IdPortada string, IdFolio int"), least).collect()
    assert len(rows) == len(expected)
    assert {tuple(r[:3]): (r.area, r.withheld) for r in rows} == {k: (None if w else area[k], w) for k, w in expected.items()}


def test_followed_plans(spark):
    day = lambda year, n=1: dt.datetime(year, 5, n)
    headers = [
        ("a1", 1, 2024, day(2024), 7), ("a2", 1, 2024, day(2024, 9), 8), ("a3", 1, 2025, day(2025), 9), ("a4", 1, 2026, None, 9),
        ("b1", 2, 2024, day(2024), 8), ("b0", 2, 2024, day(2024), 8), ("b2", 2, 2025, day(2025), 8),
        ("c1", 3, 2024, day(2024), 8), ("c2", 3, 2026, day(2026), 8),  # a year without an interview between them
        ("n1", 999999, 2024, day(2024), 8), ("n2", 999999, 2025, day(2025), 8),
    ]
    sowing = [(i, 1, 0, 0, Decimal(a)) for i, a in (("a1", 50), ("a2", 2), ("a2", 3), ("b0", 5), ("b1", 70), ("c1", 1), ("n1", 1))]
    previous = [("a3", 1, Decimal(4)), ("a3", 1, Decimal(4)), ("a3", 1, Decimal(3)), ("b2", 2, Decimal(6)), ("a4", 1, Decimal(9)), ("n2", 1, Decimal(1))]
    found = plans_against_outcomes(
        spark.createDataFrame(sowing, SOWING), spark.createDataFrame(previous, "IdPortada string, IdGrano int, AreaCicloAnt decimal(10,2)"),
        spark.createDataFrame(headers, "IdPortada string, IdFolio int, Anio int, FechaEntrevista timestamp_ntz, IdDeptoexplt int"))
    assert sorted(map(tuple, found.collect())) == [(2024, 8, 1, 2, 10, 4, 0.4), (2024, 8, 2, 1, 0, 6, None), (2025, 9, 1, 1, 0, 9, None)]


def test_totals_of_a_load(spark, sf0001):
    """The departments' totals hold what the headline estimate has for them."""
    headline = defaultdict(Decimal)
    for r in q.expected_area_by_crop_place(spark, sf0001).collect():
        headline[r.IdGrano, r.IdDeptoexp] += r.area
    totals = {(r.IdGrano, r.IdDepto): r for r in q.publishable_area_table(spark, sf0001).collect() if r.IdMunicipio is None}
    assert set(totals) == set(headline)
    assert all(r.withheld or r.area == headline[k] for k, r in totals.items())
    assert q.plans_against_outcomes(spark, sf0001).columns == ["Anio", "IdDepto", "IdGrano", "producers", "planned", "reported", "realised"]
