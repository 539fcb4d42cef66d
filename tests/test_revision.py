"""A revised questionnaire taken into use: catalogs are updated, and refused interviews come in."""

import os
import tempfile

from surco.plans import tables as T
from surco.plans.corrections import CORRECTED_JOBS
from surco.plans.revision import QUESTIONNAIRE_JOBS, adopt_questionnaire
from surco.plans.survey import CATEGORY_IDS, CURRENT_QUESTIONNAIRE, PREVIOUS_QUESTIONNAIRE, SurveyConfig
from surco.plans.warehouse import WarehouseRun
from surco.sources.exports import read_exports
from surco.sources.schemas import EXPORT_SCHEMAS
from surco.sources.store import ParquetStore


def test_adoption(spark, data_root):
    """The old version lacks two departments, misspells a country and knows one that the new version dropped."""
    exports = read_exports(spark, os.path.join(data_root, "odd"))
    current = [r for r in exports.category_options.distinct().collect() if r.questionnaireid == CURRENT_QUESTIONNAIRE]
    of = lambda name: {r.value: r for r in current if r.categoriesid == CATEGORY_IDS[name]}
    departments, municipalities, countries, causes = map(of, ("department", "municipality", "country", "cause"))
    lacking, misspelt = sorted(departments)[:2], min(countries)
    old = [r.asDict() | {"questionnaireid": PREVIOUS_QUESTIONNAIRE} for r in current
           if not (r.categoriesid == CATEGORY_IDS["department"] and r.value in lacking)]
    for r in old:
        if r["categoriesid"] == CATEGORY_IDS["country"] and r["value"] == misspelt:
            r["text"] = "Misspelt"
    dropped = {"questionnaireid": PREVIOUS_QUESTIONNAIRE, "categoriesid": CATEGORY_IDS["country"], "value": 900, "text": "Dropped", "parentvalue": None}
    # An entry too long to be stored: the old one stays.
    too_long = min(causes)
    new = [r.asDict() | ({"text": "x" * 300} if r.categoriesid == CATEGORY_IDS["cause"] and r.value == too_long else {}) for r in current]
    schema = EXPORT_SCHEMAS["category_options"]
    options = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in [*old, dropped, *new]], schema)
    exports = exports.replace(category_options=options)

    store = ParquetStore(spark, tempfile.mkdtemp(prefix="surco-store-"))
    WarehouseRun(spark, exports, store, SurveyConfig(questionnaire=PREVIOUS_QUESTIONNAIRE)).load_warehouse()
    read = lambda c: store.read(c.table, c.schema).collect()
    before = {job.name: set(read(job.contract)) for job in CORRECTED_JOBS}
    report = {r.table: r for r in adopt_questionnaire(spark, exports, store).collect()}

    assert [*report] == [j.name for j in [*QUESTIONNAIRE_JOBS, *CORRECTED_JOBS]]
    inside = sum(m.parentvalue in lacking for m in municipalities.values())
    assert inside > 0
    assert {n: (report[n].added, report[n].changed) for n in ("dim_department", "dim_municipality", "dim_country", "dim_cause")} == {
        "dim_department": (2, 0), "dim_municipality": (inside, 0), "dim_country": (0, 1), "dim_cause": (0, 0)}
    names = {r.IdPais: r.Pais for r in read(T.PAIS_REMESAS)}
    assert names == {v: r.text for v, r in countries.items()} | {900: "Dropped"}
    assert {r.IdCausa: r.Causa for r in read(T.CAUSAS)} == {v: r.text for v, r in causes.items()}
    assert report["interviews"].added > 0
    for job in CORRECTED_JOBS:
        rows = read(job.contract)
        assert before[job.name] <= set(rows) and report[job.name].total_rows == len(rows)
    assert {r.IdDeptoexplt for r in set(read(T.PORTADA)) - before["interviews"]} & set(lacking)

    for r in adopt_questionnaire(spark, exports, store).collect():
        assert (r.added, r.changed, r.total_rows) == (0, 0, report[r.table].total_rows)
