"""Insert-only loading: keys, parent checks, quarantine, reruns and interrupted writes."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from surco.operators.frames import dedupe_by_key
from surco.operators.lookups import new_rows, require_parent
from surco.plans import tables as T
from surco.plans.jobs import CHILD_JOBS, HEADER_JOB
from surco.plans.warehouse import CatalogsNotLoaded, LoadInterrupted, WarehouseRun, first_run
from surco.sources.exports import read_exports
from surco.sources.store import ParquetStore


def _store(spark):
    return ParquetStore(spark, tempfile.mkdtemp(prefix="surco-store-"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_new_rows_compares_keys_only_and_keeps_null_keys(spark):
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    target = spark.createDataFrame([(1, "zzz")], "k int, v string")
    got = sorted((r.k if r.k is not None else -1, r.v) for r in new_rows(batch, target, "k").collect())
    assert got == [(-1, "d"), (2, "b"), (2, "c")]


def test_stored_keys_are_made_distinct_before_they_are_compared(spark, capsys):
    batch = spark.createDataFrame([(1, "a")], "k int, v string")
    new_rows(batch, spark.range(9).selectExpr("cast(id % 2 as int) as k"), "k").explain()
    assert "HashAggregate(keys=[k" in capsys.readouterr().out


def test_headers_are_looked_up_before_answers_become_rows(spark, sf0001, capsys):
    store = _store(spark)
    exports = read_exports(spark, sf0001)
    WarehouseRun(spark, exports, store).load_warehouse()
    for job in CHILD_JOBS:
        if job.name != "sowing_plan":  # its roster rows come as rows
            WarehouseRun(spark, exports, store).child_rows(job)(require_parent).explain()
            plan = capsys.readouterr().out
            assert plan.index("Generate") < plan.index("LeftSemi"), job.name


def test_child_tables_share_one_choice_of_interviews(spark, sf0001):
    exports, store = read_exports(spark, sf0001), _store(spark)
    run = lambda: WarehouseRun(spark, exports, store)
    run().load_catalogs()
    run().run_jobs([HEADER_JOB])
    causes = CHILD_JOBS[0]
    ids = lambda table: {r.IdPortada for r in store.read(table.table, table.schema).select("IdPortada").collect()}
    headers = ids(T.PORTADA)
    assert {r.interview__id for r in run().exports_with_header(CHILD_JOBS).collect()} == headers
    run().run_job(causes)
    marked = {r.interview__id for r in run().exports_with_header(CHILD_JOBS).where(F.col(causes.name)).collect()}
    assert marked == ids(causes.contract) and marked < headers


def test_stored_interviews_of_all_child_tables_are_joined_once(spark, sf0001):
    exports, store = read_exports(spark, sf0001), _store(spark)
    run = WarehouseRun(spark, exports, store)
    run.load_warehouse()
    plan = run.exports_with_header(CHILD_JOBS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1


def test_a_reload_with_quarantined_rows_computes_its_batch_once(spark, sf001):
    """Refused rows that come again are left out, new ones are added, and repeated ones count."""
    plans = {}

    class Watched(ParquetStore):
        def write_batch(self, table, rows, *args, **kwargs):
            plans[table] = rows._jdf.queryExecution().withCachedData().toString()
            return super().write_batch(table, rows, *args, **kwargs)

    exports, store = read_exports(spark, sf001), Watched(spark, tempfile.mkdtemp(prefix="surco-store-"))
    WarehouseRun(spark, exports, store).load_catalogs()
    load = lambda responses: WarehouseRun(spark, exports.replace(responses=responses), store).run_job(HEADER_JOB)
    assert load(exports.responses).refused > 0 and "InMemoryRelation" not in plans["Portada"]
    refused = store.read_refused("Portada", T.PORTADA.checked_schema)
    before = _rows(refused.select("row_key"))
    again = load(exports.responses)
    assert (again.accepted, again.refused) == (0, 0)
    assert plans["Portada"].count("InMemoryRelation") == 2
    one = min(before)[0]
    changed = exports.responses.withColumn("otros_robros", F.when(F.col("interview__id") == one, "{77}").otherwise(F.col("otros_robros")))
    assert load(changed).refused == 1
    assert _rows(store.read_refused("Portada", T.PORTADA.checked_schema).select("row_key")) == before + Counter([(one,)])


def test_equal_neighbouring_ids_take_little_space(spark):
    """Rows of 40,000 made-up interviews, three each."""
    store = _store(spark)
    ids = spark.range(0, 40000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("id"), F.explode(F.sequence(F.lit(1), F.lit(3))).alias("n"))
    store.write_batch("t", ids, F.lit(True), "r")
    size = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(f"{store.root}/t") for f in files)
    assert size < 40000 * 32


def test_dedupe_is_independent_of_partitioning(spark):
    rows = [("f", i % 3, f"2026-03-0{1 + i % 5} 10:00:00", f"id{i}") for i in range(40)] + [("g", None, None, "x")]
    df = spark.createDataFrame(rows, "key string, m int, ts string, id string").withColumn("ts", F.to_timestamp_ntz("ts"))
    order = [(F.col("ts"), "desc_time"), (F.col("id"), "asc")]
    one = dedupe_by_key(df.repartition(1), ["key"], order).collect()
    many = dedupe_by_key(df.repartition(7), ["key"], order).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    kept = {r.key: r.id for r in one}
    assert kept["f"] == "id14"  # latest date (day 5), then smallest id among i = 4, 9, 14, ... as text
    assert kept["g"] == "x"


def test_second_run_adds_nothing(spark, sf0001):
    store = _store(spark)
    exports = read_exports(spark, sf0001)
    first = dict(WarehouseRun(spark, exports, store).load_warehouse())
    assert first["interviews"] > 0 and first["dim_department"] > 0
    second = dict(WarehouseRun(spark, exports, store).load_warehouse())
    assert set(second) == {"producers", "interviews", *[j.name for j in CHILD_JOBS]}
    assert all(v == 0 for v in second.values())


def test_first_run_counts_equal_planned_rows(spark, sf0001):
    store = _store(spark)
    exports = read_exports(spark, sf0001)
    loaded = dict(WarehouseRun(spark, exports, store).load_warehouse())
    planned = first_run(spark, exports)
    for name, outcome in planned.outcomes.items():
        assert loaded[name] == outcome.stored_rows.count(), name
    stored = store.read("Portada", T.PORTADA.schema)
    assert _rows(stored) == _rows(planned.outcomes["interviews"].stored_rows)


def test_orphans_load_once_their_header_exists(spark, sf0001):
    exports = read_exports(spark, sf0001)
    done = exports.responses.where("resultado = 1").select("interview__id").limit(5)
    held_ids = [r.interview__id for r in done.collect()]
    partial = exports.replace(interview_register=exports.interview_register.where(~F.col("interviewid").isin(held_ids)))
    store = _store(spark)
    WarehouseRun(spark, partial, store).load_warehouse()
    causes = store.read("CausaSiembra", T.CAUSA_SIEMBRA.schema)
    assert causes.where(F.col("IdPortada").isin(held_ids)).count() == 0
    WarehouseRun(spark, exports, store).load_warehouse()
    full = _store(spark)
    WarehouseRun(spark, exports, full).load_warehouse()
    for contract in (T.PORTADA, T.CAUSA_SIEMBRA, T.SIEMBRA, T.INSPRACTMAQ_SIEMBRA):
        assert _rows(store.read(contract.table, contract.schema)) == _rows(full.read(contract.table, contract.schema))


def test_uncommitted_batch_is_invisible(spark, sf0001):
    store = _store(spark)
    exports = read_exports(spark, sf0001)
    WarehouseRun(spark, exports, store).load_catalogs()
    # A batch folder without _SUCCESS, as left by a writer killed mid-job.
    broken = os.path.join(store.root, "Departamento", "99990101T000000000000-deadbeef-dim_department", "load_outcome=ok")
    os.makedirs(broken)
    spark.createDataFrame([(99, "NOT COMMITTED")], "IdDepto int, Departamento string").write.parquet(os.path.join(broken, "x"))
    ids = {r.IdDepto for r in store.read("Departamento", T.DEPARTAMENTO.schema).collect()}
    assert 99 not in ids and len(ids) == 14


def test_interrupted_run_resumes_to_same_warehouse(spark, sf0001):
    exports = read_exports(spark, sf0001)
    store = _store(spark)
    try:
        WarehouseRun(spark, exports, store).load_warehouse(stop_after="previous_cycle")
    except LoadInterrupted:
        pass
    WarehouseRun(spark, exports, store).load_warehouse()
    clean = _store(spark)
    WarehouseRun(spark, exports, clean).load_warehouse()
    for contract in T.ALL_CONTRACTS.values():
        if contract.table == "EncuestasContestadas":
            continue
        assert _rows(store.read(contract.table, contract.schema)) == _rows(clean.read(contract.table, contract.schema)), contract.table


def test_interview_tables_need_catalogs(spark, sf0001):
    import pytest

    with pytest.raises(CatalogsNotLoaded):
        WarehouseRun(spark, read_exports(spark, sf0001), _store(spark)).load_interview_tables()


def test_quarantine_reasons(spark, sf001):
    run = first_run(spark, read_exports(spark, sf001))
    refused = run.outcomes["sowing_plan"].refused_rows
    reasons = {tuple(r.reasons) for r in refused.select("reasons").distinct().collect()}
    assert all(list(r) == sorted(set(r)) for r in reasons)
    flat = {x for r in reasons for x in r}
    assert flat <= {"null_required", "overflow", "too_long", "missing_parent_catalog"}
    assert "missing_parent_catalog" in flat
    accepted = run.outcomes["sowing_plan"].stored_rows
    assert accepted.where(F.col("IdMuniexp").isNull() | F.col("Area").isNull()).count() == 0
    header = run.outcomes[HEADER_JOB.name]
    assert header.refused_rows.where(F.array_contains("reasons", "null_required")).count() > 0


def test_independent_jobs_share_a_layer_and_concurrent_load_matches_sequential(spark, sf0001):
    from surco.plans.jobs import ALL_JOBS
    from surco.plans.warehouse import dependency_layers

    layers = [[j.name for j in layer] for layer in dependency_layers(ALL_JOBS)]
    position = {name: i for i, layer in enumerate(layers) for name in layer}
    assert position["dim_municipality"] > position["dim_department"]
    assert position["interview_causes"] > position["interviews"] > position["dim_municipality"]
    assert position["producers"] == position["interviews"]
    assert sorted(n for layer in layers for n in layer) == sorted(j.name for j in ALL_JOBS)
    exports = read_exports(spark, sf0001)
    one = WarehouseRun(spark, exports, _store(spark), parallel_jobs=1).load_warehouse()
    many = WarehouseRun(spark, exports, _store(spark), parallel_jobs=4).load_warehouse()
    assert one == many


def test_table_jobs_do_not_depend_on_partitioning(spark, sf0001):
    from surco import queries as q

    def run(shuffle, split_bytes):
        old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        try:
            return {name: _rows(getattr(q, name)(spark, sf0001)) for name in ("producers", "interviews", "sowing_plan")}
        finally:
            for k, v in old.items():
                spark.conf.set(k, v)

    assert run(2, 128 * 1024 * 1024) == run(13, 16 * 1024)
