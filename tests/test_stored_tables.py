"""What loads leave in a store: corrections, the answered-interview log, the quarantine, snapshots and the analysis table."""

import datetime as dt
import json
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surco import queries as q
from surco.plans import tables as T
from surco.plans.corrections import CORRECTED_JOBS, apply_corrections, checked_rows
from surco.plans.warehouse import WarehouseRun, answered_log_job
from surco.sources.exports import read_exports
from surco.sources.store import ParquetStore


def _store(spark):
    return ParquetStore(spark, tempfile.mkdtemp(prefix="surco-store-"))


def _rows(df):
    return Counter(map(str, df.collect()))


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """A store after a first load of the odd exports."""
    exports = read_exports(spark, os.path.join(data_root, "odd"))
    store = _store(spark)
    WarehouseRun(spark, exports, store).load_warehouse()
    return exports, store


def test_corrected_store_equals_a_fresh_load(spark, loaded):
    """Earlier exports lacked some interviews, had other answers, and held some that were withdrawn since."""
    exports, fresh = loaded
    part = F.pmod(F.xxhash64("interview__id"), F.lit(5))
    responses = exports.responses
    renamed = lambda df, c: df.withColumn(c, F.concat(F.lit("old-"), c))
    earlier = exports.replace(
        responses=responses.where(part != 0).withColumn("resul", F.when(part == 1, "{25,25}").otherwise(F.col("resul")))
        .unionByName(renamed(responses.where(part == 2), "interview__id")),
        interview_register=exports.interview_register.unionByName(renamed(exports.interview_register, "interviewid")))
    store = _store(spark)
    WarehouseRun(spark, earlier, store).load_warehouse()
    report = {r.table: r for r in apply_corrections(spark, exports, store).collect()}
    for job in CORRECTED_JOBS:
        assert _rows(checked_rows(store, job)) == _rows(checked_rows(fresh, job)), job.name
        assert report[job.name].total_rows == store.read(job.contract.table, job.contract.schema).count()
    assert min(report["interviews"].added, report["interviews"].removed, report["interview_causes"].changed) > 0
    assert report["previous_cycle"].changed == 0
    for r in apply_corrections(spark, exports, store).collect():
        assert (r.added, r.removed, r.changed, r.total_rows) == (0, 0, 0, report[r.table].total_rows)
    # An insert-only load goes on from the corrected tables.
    assert {n for _, n in WarehouseRun(spark, exports, store).load_warehouse()} == {0}


def test_headers_are_logged_once(spark, loaded, sf0001):
    _, store = loaded
    schema = T.ENCUESTAS_CONTESTADAS.schema
    headers = store.read("Portada", T.PORTADA.schema)
    assert _rows(store.read("EncuestasContestadas", schema).select("IdPortada")) == _rows(headers.select("IdPortada"))
    root, now = tempfile.mkdtemp(prefix="surco-store-"), dt.datetime(2026, 5, 1, 12, 30)
    first = q.answered_interview_log(spark, sf0001, now, root)
    assert first.count() > 0 and {r.creado_el for r in first.collect()} == {now}
    assert q.answered_interview_log(spark, sf0001, now + dt.timedelta(days=1), root).count() == 0
    log = ParquetStore(spark, root).read("EncuestasContestadas", schema)
    assert _rows(log) == _rows(first) and answered_log_job().contract.table == "EncuestasContestadas"


def test_table_job_appends_to_its_table(spark, sf0001):
    root = tempfile.mkdtemp(prefix="surco-store-")
    added = q.interview_causes(spark, sf0001, root)
    assert _rows(added) == _rows(q.interview_causes(spark, sf0001)) == _rows(ParquetStore(spark, root).read("CausaSiembra", T.CAUSA_SIEMBRA.schema))
    assert q.interview_causes(spark, sf0001, root).count() == 0


def test_quarantine_is_read_back(spark, loaded, data_root):
    exports, store = loaded
    stored = q.quarantined_rows(spark, os.path.join(data_root, "odd"), store.root)
    by_job = Counter(r.tbl for r in stored.collect())
    run = WarehouseRun(spark, exports, _store(spark))
    run.load_warehouse()
    assert by_job == Counter({name: o.refused for name, o in run.outcomes.items() if o.refused}) and by_job["sowing_plan"] > 0
    assert all(r.reasons == sorted(set(r.reasons)) and r.reasons for r in stored.collect())


def test_load_reads_only_its_snapshot(spark, sf0001):
    """The exports change after they are staged; the static catalogs come from files with ids as text or numbers."""
    data, root = tempfile.mkdtemp(prefix="surco-exports-"), tempfile.mkdtemp(prefix="surco-snapshot-") + "/s"
    for name in os.listdir(sf0001):
        if name != "code_lists.parquet":
            shutil.copyfile(os.path.join(sf0001, name), os.path.join(data, name))  # without their read-only mode
    files = defaultdict(list)
    for r in read_exports(spark, sf0001).code_lists.collect():
        quoted = r.catalog in ("season", "remittance_band")
        files[r.catalog].append({"code": r.code if quoted else int(r.code), "label": r.label, "kind": r.kind})
    for name, entries in files.items():
        with open(f"{data}/{name}.json", "w") as out:
            json.dump(entries, out)
    expected = {r.table: r.rows_added for r in q.load_warehouse(spark, sf0001).collect()}
    store = tempfile.mkdtemp(prefix="surco-store-")
    assert {r.table: r.rows_added for r in q.load_warehouse(spark, data, store, snapshot_root=root, catalog_files=data).collect()} == expected
    os.truncate(os.path.join(data, "responses.parquet"), 0)
    again = q.load_warehouse(spark, root, store)
    assert {r.rows_added for r in again.collect()} == {0}


def test_analysis_table_totals_what_the_tables_hold(spark, loaded, data_root):
    _, store = loaded
    table = q.interview_analysis_table(spark, os.path.join(data_root, "odd"), store.root)
    rows = {r.IdPortada: r for r in table.collect()}
    read = lambda c: store.read(c.table, c.schema).collect()
    assert len(rows) == table.count() == len(read(T.PORTADA))
    areas, causes, inputs = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in read(T.SIEMBRA):
        areas[r.IdPortada, r.IdGrano] += r.Area
    for r in read(T.CAUSA_SIEMBRA):
        causes[r.IdPortada].add(r.IdCausa)
    for r in read(T.INSPRACTMAQ_SIEMBRA):
        inputs[r.IdPortada].add(r.IdInsPracMaq)
    cause = {r.IdCausa: r.Causa for r in read(T.CAUSAS)}
    resource = {r.IdInsPracMaq: r for r in read(T.INSPRACTMAQ)}
    for i, r in rows.items():
        assert (r.area_maiz, r.area_frijol, r.area_sorgo, r.area_arroz) == tuple(areas[i, crop] for crop in (1, 2, 3, 4))
        assert r.causas == sorted(cause[c] for c in causes[i])
        assert r.practicas == sorted(resource[c].InsPracMaq for c in inputs[i] if resource[c].Tipo == "Practicas")
    assert sum(r.anterior_maiz for r in rows.values()) == sum(r.AreaCicloAnt for r in read(T.COMPARA) if r.IdGrano == 1)
    assert any(r.creditos for r in rows.values()) and any(r.insumos == [] for r in rows.values())


def test_analysis_table_moves_ids_not_labels(spark, loaded, data_root):
    _, store = loaded
    plan = q.interview_analysis_table(spark, os.path.join(data_root, "odd"), store.root)._jdf.queryExecution().executedPlan().toString()
    merged = [line for line in plan.splitlines() if "keys=[IdPortada" in line and "partial_collect_set" in line]
    assert len(merged) == 3 and not any("struct" in line for line in merged)
