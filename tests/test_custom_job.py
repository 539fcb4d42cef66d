"""User-defined table jobs: rename and cast, custom transform, insert-only load and quarantine."""

import os
import tempfile
from collections import Counter

from oracle import diff, duckdb_rows, multiset
from surco.operators.integrity import Col, TableContract
from surco.plans.custom import VISIT_OUTCOME_JOB, VISIT_OUTCOME_ROWS, define_table_job, run_table_job
from surco.sources.exports import read_exports
from surco.sources.store import ParquetStore


def _store(spark):
    return ParquetStore(spark, tempfile.mkdtemp(prefix="surco-custom-"))


def test_example_job_matches_sql_and_reruns_add_nothing(spark, data_root):
    odd = os.path.join(data_root, "odd")
    exports = read_exports(spark, odd)
    store = _store(spark)
    first = run_table_job(spark, exports, store, VISIT_OUTCOME_JOB)
    second = run_table_job(spark, exports, store, VISIT_OUTCOME_JOB)
    assert first.accepted > 0 and second.accepted == 0
    assert second.refused == 0  # they are in the quarantine already
    stored = store.read("ResultadoVisita", VISIT_OUTCOME_JOB.contract.schema)
    rows = [tuple(r) for r in stored.collect()]
    cols, ref = duckdb_rows(odd, VISIT_OUTCOME_ROWS)
    assert stored.columns == cols
    assert multiset(rows) == multiset(ref), diff(rows, ref)


def test_defined_job_renames_casts_transforms_and_quarantines(spark, data_root):
    contract = TableContract(
        table="Lecturas",
        columns=(Col("Id", "string", required=True, max_length=3), Col("Valor", "int", required=True)),
        load_key="Id",
    )
    # Made-up readings: one id too long for the column, one null value.
    raw = spark.createDataFrame([("a", "1"), ("b", "2"), ("toolong", "3"), ("c", None)], "code string, reading string")
    job = define_table_job(
        "readings",
        contract,
        lambda ctx: raw,
        rename={"code": ("Id", "string"), "reading": ("Valor", "int")},
        transform=lambda df: df.withColumn("Valor", df.Valor * 10),
    )
    store = _store(spark)
    exports = read_exports(spark, os.path.join(data_root, "sf0.001"))
    out = run_table_job(spark, exports, store, job)
    assert (out.accepted, out.refused) == (2, 2)
    assert Counter(tuple(r) for r in store.read("Lecturas", contract.schema).collect()) == Counter([("a", 10), ("b", 20)])
    again = run_table_job(spark, exports, store, job)
    assert again.accepted == 0

