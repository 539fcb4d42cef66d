"""Reports and checks over a few made-up exports, with results worked out by hand.

North (department 1) has municipality Alfa (11); South (2) has Beta (12).  Interview ``good`` was exported
twice and loads; ``lost`` names an unknown municipality, so its header is refused; ``late`` is not registered;
``open`` was never completed.
"""

import datetime as dt
import os
import tempfile

import pytest

from surco import queries as q
from surco.plans.survey import CATEGORY_IDS, CURRENT_QUESTIONNAIRE
from surco.sources.schemas import EXPORT_SCHEMAS

GPS = '{"Altitude": 12.5, "Latitude": "14.1", "Longitude": -88.5, "Accuracy": 5}'
GOOD = {"interview__id": "good", "folio": 1, "fecha_entr": dt.datetime(2026, 3, 2, 10), "resultado": 1, "departamento": "North",
        "municipio": "Alfa", "geo_est": GPS, "tipo_prod": "1", "resul": "{1,99}", "tipo_cul": "{1}", "areamaiz": 12000.0, "expec": "{1}",
        "num_expl_agricm": 1}
RESPONSES = [
    GOOD,
    GOOD,
    GOOD | {"interview__id": "lost", "folio": 2, "departamento": "South", "municipio": "Nowhere", "resul": "{1}", "tipo_cul": None, "expec": None,
            "geo_est": '{"Altitude": 1500, "Latitude": -999999999, "Longitude": 1, "Accuracy": 1}'},
    GOOD | {"interview__id": "late", "folio": 3, "fecha_entr": dt.datetime(2026, 3, 3), "resul": "{1,1}", "tipo_cul": None, "expec": None, "geo_est": None},
    {"interview__id": "open", "folio": 4, "departamento": "North"},
]
OPTIONS = [("department", 1, "North", None), ("department", 2, "South", None), ("municipality", 11, "Alfa", 1), ("municipality", 12, "Beta", 2),
           ("cause", 1, "Rain", None)]
LISTS = [("crop", "1", "Maize"), ("season", "1", "First"), ("seed", "101", "Local")]
SEEDS = [("good", "{1,1,101}", 10.0), ("good", "{1,1,101}", 20.0), ("good", "{1,9,101}", 90.0), ("good", "{1,8,777}", 5.0), ("good", "{1,1}", 5.0)]


@pytest.fixture(scope="module")
def data(spark):
    folder = tempfile.mkdtemp(prefix="surco-made-up-")
    rows = {
        "responses": [tuple(r.get(c) for c in EXPORT_SCHEMAS["responses"].names) for r in RESPONSES],
        "interview_register": [(i, "Completed", None) for i in ("good", "lost", "open")],
        "category_options": [(CURRENT_QUESTIONNAIRE, CATEGORY_IDS[c], v, t, p) for c, v, t, p in OPTIONS],
        "code_lists": [(*r, None) for r in LISTS],
        "rmaiz": [("good", "{1}", 1, 11)],
        "rsemillam": [(i, v, a, None) for i, v, a in SEEDS],
    }
    for name, schema in EXPORT_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


EXPECTED = {
    "stage_raw_exports": [("category_options", 5), ("code_lists", 3), ("interview_register", 3), ("responses", 5), ("rmaiz", 1), ("rsemillam", 5)],
    # Two of the four completed exports of North have a position; that of South is marked as unknown.
    "gps_quality_by_department": [("North", 3, 1, 0, 0, 1), ("South", 1, 0, 1, 1, 0)],
    "approx_distinct_producers_by_department": [("North", 2.0, 3), ("South", 1.0, 1)],
    "seed_vector_anomalies": [(1, "bad_season", 2), (1, "short_vector", 1), (1, "unknown_seed", 1)],
    # Both exports expect the crop, and each counts for each other's answer: 4 rows for each of the 3 seed rows that load.
    "area_quantiles_by_crop": [(1, 20.0, 90.0, 90.0, 12)],
    # Stored coordinates have three digits before the point.
    "type_conformance_violations": [
        *[("previous_cycle", "good", "AreaCicloAnt", "12000", "overflow")] * 2,
        *[(job, key, c, v, "overflow") for job, key in (("interviews", "lost"), ("producers", "2"))
          for c, v in (("Altitud", "1500"), ("Latitud", "-999999999"))]],
    "required_null_violations": [("interviews", "IdMunicipioexp", 1), ("producers", "IdMunicipio", 1)],
    "duplicate_key_violations": [("interviews", "good", 2)],
    "foreign_key_violations": [("interview_causes", "IdCausa", "99", 2), ("sowing_plan", "IdSemilla", "777", 4), ("sowing_plan", "IdEpoca", "8", 4)],
    "pending_orphan_children": [("interview_causes", "late", 2), ("interview_causes", "lost", 1)],
    "quarantined_rows": [("interviews", "lost", ["null_required", "overflow"]), ("producers", "2", ["null_required", "overflow"]),
                         *[("interview_causes", "good", ["missing_parent_catalog"])] * 2, *[("previous_cycle", "good", ["overflow"])] * 2,
                         *[("sowing_plan", "good", ["missing_parent_catalog"])] * 4],
    "duplicate_interview_exports": [("good", 2, 1, 2)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_results_by_hand(spark, data, name):
    found = sorted(map(str, map(tuple, getattr(q, name)(spark, data).collect())))
    if name == "stage_raw_exports":
        found = [r for r in found if not r.endswith(" 0)")]
    assert found == sorted(map(str, EXPECTED[name]))


def test_log_has_the_loaded_header(spark, data):
    now = dt.datetime(2026, 4, 1)
    assert list(map(tuple, q.answered_interview_log(spark, data, now).collect())) == [("good", now)]
