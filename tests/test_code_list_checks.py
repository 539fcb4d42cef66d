"""Place-name suggestions against plain edit distances, and the laws of comparing two questionnaire versions."""

import os

from surco import queries as q
from surco.plans import checks
from surco.plans.survey import CURRENT_QUESTIONNAIRE, PREVIOUS_QUESTIONNAIRE
from surco.sources.catalogs import option_catalogs
from surco.sources.exports import read_exports


def edits(a: str, b: str) -> int:
    """Least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_are_the_nearest_names(spark, data_root):
    data = os.path.join(data_root, "odd")
    names = {}
    for r in checks.catalog_place_names(read_exports(spark, data), q.CONFIG).collect():
        names.setdefault(r.field, set()).add(r.value)
    expected = set()
    for r in q.unmatched_place_names(spark, data).collect():
        if r.value is not None:
            spelt = r.value.strip(" ").upper()
            distance = {n: edits(spelt, n.strip(" ").upper()) for n in names[r.field]}
            expected |= {(r.field, r.value, n, d, r.rows) for n, d in distance.items() if d == min(distance.values())}
    found = list(map(tuple, q.place_name_suggestions(spark, data).collect()))
    assert set(found) == expected and len(found) == len(expected) > 0 and 0 in {r[3] for r in found}


def test_swapped_versions_swap_the_changes(spark, sf0001):
    swap = {"added": "dropped", "dropped": "added", "relabelled": "relabelled"}
    there = {tuple(r) for r in q.option_store_drift(spark, sf0001).collect()}
    back = q.option_store_drift(spark, sf0001, PREVIOUS_QUESTIONNAIRE, CURRENT_QUESTIONNAIRE).collect()
    assert {(c, v, swap[change], new, old) for c, v, change, old, new in back} == there
    assert {r[2] for r in there} == set(swap)


def test_spark_knows_that_code_lists_are_small(spark):
    """Otherwise it moves every answer to its code instead of the list to the answers."""
    options = spark.range(3).selectExpr("if(id = 0, 'old', 'new') questionnaireid", "'c' categoriesid", "id value", "'t' text", "null parentvalue")
    lists = option_catalogs(options, [("all", None, "c"), ("current", "new", "c"), ("none", None, "d")])
    assert sorted((r.name, r.value) for r in lists.collect()) == [("all", 0), ("all", 1), ("all", 2), ("current", 1), ("current", 2)]
    assert option_catalogs(options, []).count() == 0
    assert int(lists._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 100_000
