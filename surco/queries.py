"""Ready-to-run jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` holds the raw exports as ``<table>.parquet``.  Functions named
after a warehouse job return the rows a first run on an empty store appends
for it; reports over warehouse tables read that same first-run plan.  Entry
points that load (``load_warehouse``, ``load_catalogs`` ...) write a fresh
store under the cluster's shared work folder (``spark.checkpoint.dir``) and
return what they appended.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.operators.integrity import duplicate_keys, null_violations, type_violations
from surco.operators.integrity import foreign_key_violations as missing_references
from surco.plans import checks, positions, producer_reports, reports
from surco.plans import tables as T
from surco.plans.jobs import (
    ALL_JOBS,
    CATALOG_JOBS,
    CHILD_JOBS,
    HEADER_JOB,
    JOBS_BY_NAME,
    PRODUCER_JOB,
    SOWING_BY_PLOT_JOB,
)
from surco.plans.survey import CATEGORY_IDS, CURRENT_QUESTIONNAIRE, PREVIOUS_QUESTIONNAIRE, RESOURCE_KINDS, STATIC_CATALOGS, SurveyConfig
from surco.plans.warehouse import (
    LoadInterrupted,
    WarehouseRun,
    answered_log_job,
    checked_batches,
    first_run,
    jobs_needed,
    quarantine,
)
from surco.sources.catalogs import option_catalogs as cut_option_catalogs
from surco.sources.catalogs import read_catalog_files, tagged_catalog
from surco.sources.exports import read_exports, stage_exports, table_path
from surco.sources.store import ParquetStore, fresh_store_root

CONFIG = SurveyConfig()
LOAD_REPORT_SCHEMA = "table string, rows_added bigint"
TOTALS_SCHEMA = "table string, total_rows bigint"


def _first(spark: SparkSession, data_dir: str, jobs=None, config: SurveyConfig = CONFIG) -> WarehouseRun:
    return first_run(spark, read_exports(spark, data_dir), config, jobs)


def _job_rows(spark: SparkSession, data_dir: str, name: str, store_root: str | None = None) -> DataFrame:
    """Rows a run appends to one table, after the jobs whose tables it reads.

    With ``store_root`` they are appended there; without, a first run is planned and nothing is written.
    """
    job = JOBS_BY_NAME[name]
    if store_root is None:
        return _first(spark, data_dir, jobs_needed(job)).outcomes[name].stored_rows
    store = ParquetStore(spark, store_root)
    run = WarehouseRun(spark, read_exports(spark, data_dir), store, CONFIG)
    run.run_jobs(jobs_needed(job))
    return store.read_batch(job.contract.table, job.contract.schema, f"{run.run_id}-{name}")


# -- table jobs (rows appended by a first run) -----------------------------------------


def dim_department(spark, data_dir, store_root=None):
    """Departments of the current questionnaire, insert-only by IdDepto."""
    return _job_rows(spark, data_dir, "dim_department", store_root)


def dim_municipality(spark, data_dir, store_root=None):
    """Municipalities with their department and repaired names, insert-only by IdMunicipio."""
    return _job_rows(spark, data_dir, "dim_municipality", store_root)


def dim_country(spark, data_dir, store_root=None):
    """Countries remittances come from, insert-only by IdPais."""
    return _job_rows(spark, data_dir, "dim_country", store_root)


def dim_cause(spark, data_dir, store_root=None):
    """Reasons to sow more, less or the same, classified by exact label."""
    return _job_rows(spark, data_dir, "dim_cause", store_root)


def dim_resource(spark, data_dir, store_root=None):
    """Static catalog of inputs, machinery and practices."""
    return _job_rows(spark, data_dir, "dim_resource", store_root)


def dim_remittance_band(spark, data_dir, store_root=None):
    """Static catalog of remittance bands."""
    return _job_rows(spark, data_dir, "dim_remittance_band", store_root)


def dim_credit_source(spark, data_dir, store_root=None):
    """Static catalog of credit sources."""
    return _job_rows(spark, data_dir, "dim_credit_source", store_root)


def dim_season(spark, data_dir, store_root=None):
    """Static catalog of sowing seasons."""
    return _job_rows(spark, data_dir, "dim_season", store_root)


def dim_seed(spark, data_dir, store_root=None):
    """Static catalog of canonical seeds, package seeds included."""
    return _job_rows(spark, data_dir, "dim_seed", store_root)


def dim_crop(spark, data_dir, store_root=None):
    """Static catalog of crops."""
    return _job_rows(spark, data_dir, "dim_crop", store_root)


def producers(spark, data_dir, store_root=None):
    """One row per producer from completed interviews, located by name, insert-only by folio."""
    return _job_rows(spark, data_dir, "producers", store_root)


def interviews(spark, data_dir, store_root=None):
    """One header per completed, registered interview with recoded answers."""
    return _job_rows(spark, data_dir, "interviews", store_root)


def interview_causes(spark, data_dir, store_root=None):
    """Chosen causes per completed interview whose header is stored."""
    return _job_rows(spark, data_dir, "interview_causes", store_root)


def previous_cycle(spark, data_dir, store_root=None):
    """Last cycle's area and production per interview and crop grown."""
    return _job_rows(spark, data_dir, "previous_cycle", store_root)


def farm_funding(spark, data_dir, store_root=None):
    """Credit, investment and remittance answers per interview and credit source."""
    return _job_rows(spark, data_dir, "farm_funding", store_root)


def sowing_plan(spark, data_dir, store_root=None):
    """Expected sowing by interview, crop, place, season and seed (seed rows paired with every plot)."""
    return _job_rows(spark, data_dir, "sowing_plan", store_root)


def sowing_plan_by_plot(spark, data_dir, store_root=None):
    """Expected sowing with each seed row tied to its own plot."""
    return _job_rows(spark, data_dir, "sowing_plan_by_plot", store_root)


def interview_resources(spark, data_dir, store_root=None):
    """Inputs, practices and machinery per interview, resolved to catalog ids."""
    return _job_rows(spark, data_dir, "interview_resources", store_root)


def answered_interview_log(spark, data_dir, now: _dt.datetime | None = None, store_root: str | None = None):
    """Load headers and log them: the interviews that this run adds to the log, with its load time."""
    store = ParquetStore(spark, store_root or fresh_store_root(spark, "warehouse"))
    run = WarehouseRun(spark, read_exports(spark, data_dir), store, CONFIG)
    run.load_catalogs()
    job = answered_log_job(now)
    run.run_jobs([HEADER_JOB, job])
    return store.read_batch(job.contract.table, job.contract.schema, f"{run.run_id}-{job.name}")


# -- reports over the warehouse ---------------------------------------------------------


def _tables(spark, data_dir, *names: str):
    """A planned first run of the named jobs and of the jobs whose tables they read."""
    wanted = {job.name for n in names for job in jobs_needed(JOBS_BY_NAME[n])}
    return _first(spark, data_dir, [job for job in ALL_JOBS if job.name in wanted])


def _loaded(spark, data_dir, *names: str) -> list[DataFrame]:
    """The tables of the named jobs after a first load of these and of the jobs whose tables they read."""
    store = ParquetStore(spark, fresh_store_root(spark, "warehouse"))
    needed = {job.name: job for n in names for job in jobs_needed(JOBS_BY_NAME[n])}
    WarehouseRun(spark, read_exports(spark, data_dir), store, CONFIG).run_jobs(list(needed.values()))
    return [store.read(c.table, c.schema) for c in (JOBS_BY_NAME[n].contract for n in names)]


def expected_area_by_crop_place(spark, data_dir):
    """Headline estimate: expected area and production by crop, department and season."""
    run = _tables(spark, data_dir, "sowing_plan")
    return reports.expected_area_by_crop_place(run.outcomes["sowing_plan"].stored_rows)


def expected_vs_previous_area(spark, data_dir):
    """Expected against last cycle's area per crop and interview department.

    The tables it needs are loaded first, so that both child tables read the same stored headers.
    """
    return reports.expected_vs_previous_area(*_loaded(spark, data_dir, "sowing_plan", "previous_cycle", "interviews"))


def plans_against_outcomes(spark, data_dir):
    """How far sowing plans came true: areas planned, and reported by the same producers a year later."""
    return producer_reports.plans_against_outcomes(*_loaded(spark, data_dir, "sowing_plan_by_plot", "previous_cycle", "interviews"))


def publishable_area_table(spark, data_dir):
    """Expected area per crop and municipality, with figures withheld that would give away a single producer's."""
    return producer_reports.publishable_area_table(*_loaded(spark, data_dir, "sowing_plan", "interviews"))


def cause_group_counts(spark, data_dir):
    """Interviews giving reasons to sow more, less or the same, per department."""
    run = _tables(spark, data_dir, "interview_causes")
    o = run.outcomes
    return reports.cause_group_counts(o["interview_causes"].stored_rows, o["dim_cause"].stored_rows, o["interviews"].stored_rows)


def credit_source_shares(spark, data_dir):
    """Share of funded interviews per credit source."""
    run = _tables(spark, data_dir, "farm_funding")
    return reports.credit_source_shares(run.outcomes["farm_funding"].stored_rows)


def remittance_by_country_band(spark, data_dir):
    """Remittance receivers by sending country and band."""
    run = _tables(spark, data_dir, "farm_funding")
    return reports.remittance_by_country_band(run.outcomes["farm_funding"].stored_rows)


def resource_adoption_rates(spark, data_dir):
    """Share of each department's interviews using each resource."""
    run = _tables(spark, data_dir, "interview_resources")
    o = run.outcomes
    return reports.resource_adoption_rates(o["interview_resources"].stored_rows, o["interviews"].stored_rows)


def seed_mix_by_crop(spark, data_dir):
    """Expected area by canonical seed within each crop."""
    run = _tables(spark, data_dir, "sowing_plan")
    return reports.seed_mix_by_crop(run.outcomes["sowing_plan"].stored_rows)


def package_seed_recipients(spark, data_dir):
    """Seed-package answers and planned package sowing per department."""
    run = _tables(spark, data_dir, "sowing_plan")
    o = run.outcomes
    return reports.package_seed_recipients(o["interviews"].stored_rows, o["sowing_plan"].stored_rows)


def producer_typology_counts(spark, data_dir):
    """Producers per department and typology."""
    run = _first(spark, data_dir, jobs_needed(PRODUCER_JOB))
    return reports.producer_typology_counts(run.outcomes["producers"].stored_rows)


def yield_by_crop_season(spark, data_dir):
    """Expected yield by crop and season."""
    run = _tables(spark, data_dir, "sowing_plan")
    return reports.yield_by_crop_season(run.outcomes["sowing_plan"].stored_rows)


def area_quantiles_by_crop(spark, data_dir):
    """Approximate area percentiles per crop."""
    run = _tables(spark, data_dir, "sowing_plan")
    return reports.area_quantiles_by_crop(run.outcomes["sowing_plan"].stored_rows)


def interview_analysis_table(spark, data_dir, store_root: str | None = None):
    """One readable row per stored interview, for BI and statistics tools; without ``store_root``, of a first load."""
    store = ParquetStore(spark, store_root or fresh_store_root(spark, "warehouse"))
    if store_root is None:
        WarehouseRun(spark, read_exports(spark, data_dir), store, CONFIG).load_warehouse()
    return reports.interview_analysis_table(lambda contract: store.read(contract.table, contract.schema))


# -- reports over the exports ---------------------------------------------------------------


def completion_rate_by_department_week(spark, data_dir):
    """Exported and completed interviews per typed department and week."""
    return reports.completion_rate_by_department_week(read_exports(spark, data_dir).responses, CONFIG.department_repairs)


def approx_distinct_producers_by_department(spark, data_dir):
    """Approximate distinct producers per typed department."""
    return reports.approx_distinct_producers_by_department(read_exports(spark, data_dir).responses, CONFIG.department_repairs)


def answer_version_conflicts(spark, data_dir):
    """Agreement between the two versions of typology and respondent."""
    return reports.answer_version_conflicts(read_exports(spark, data_dir).responses)


def producer_interview_history(spark, data_dir):
    """Completed interviews per producer over time and place."""
    return reports.producer_interview_history(read_exports(spark, data_dir).responses)


def producers_with_many_places(spark, data_dir):
    """Producers naming more than one place."""
    return reports.producers_with_many_places(read_exports(spark, data_dir).responses)


def gps_quality_by_department(spark, data_dir):
    """GPS completeness and plausibility per typed department."""
    return reports.gps_quality_by_department(read_exports(spark, data_dir).responses, CONFIG.department_repairs)


def interviews_at_same_spot(spark, data_dir, within_m: float = 100.0):
    """Interviews recorded at most ``within_m`` metres from others."""
    return positions.interviews_at_same_spot(read_exports(spark, data_dir).responses, within_m)


def answer_frequencies(spark, data_dir):
    """Tabulation of every multi-select answer with labels."""
    return checks.answer_frequencies(read_exports(spark, data_dir), CONFIG)


# -- data-quality checks ---------------------------------------------------------------------


def unknown_option_codes(spark, data_dir):
    """Answer codes missing from their code list."""
    return checks.unknown_option_codes(read_exports(spark, data_dir), CONFIG)


def unmatched_place_names(spark, data_dir):
    """Typed place names that match no catalog name."""
    return checks.unmatched_place_names(read_exports(spark, data_dir), CONFIG)


def place_name_suggestions(spark, data_dir):
    """The catalog names nearest to each typed place name that matches none."""
    return checks.place_name_suggestions(read_exports(spark, data_dir), CONFIG)


def option_store_drift(spark, data_dir, current: str = CURRENT_QUESTIONNAIRE, other: str = PREVIOUS_QUESTIONNAIRE):
    """Codes that the questionnaire's current version adds, drops or relabels."""
    return checks.option_store_drift(spark.read.parquet(table_path(data_dir, "option_store")), current, other)


def ambiguous_municipality_names(spark, data_dir):
    """Municipality names shared by several departments."""
    return checks.ambiguous_municipality_names(read_exports(spark, data_dir), CONFIG)


def roster_plot_count_mismatch(spark, data_dir):
    """Declared plot counts that differ from the plot rows exported."""
    return checks.roster_plot_count_mismatch(read_exports(spark, data_dir))


def seed_vector_anomalies(spark, data_dir):
    """Seed rows with short paths, impossible seasons or unknown seeds."""
    return checks.seed_vector_anomalies(read_exports(spark, data_dir))


def orphan_roster_rows(spark, data_dir):
    """Roster rows no sowing-plan row can use."""
    return checks.orphan_roster_rows(read_exports(spark, data_dir))


def register_coverage(spark, data_dir):
    """Export against platform register reconciliation."""
    return checks.register_coverage(read_exports(spark, data_dir))


def duplicate_interview_exports(spark, data_dir):
    """Interviews exported more than once."""
    return checks.duplicate_interview_exports(read_exports(spark, data_dir).responses)


_LOADED_JOBS = [PRODUCER_JOB, HEADER_JOB, *CHILD_JOBS]


def _checked(spark: SparkSession, data_dir: str) -> WarehouseRun:
    store = ParquetStore(spark, fresh_store_root(spark, "checked"))
    return checked_batches(spark, read_exports(spark, data_dir), store, CONFIG)


def type_conformance_violations(spark, data_dir):
    """Values of the first run's batches that do not fit their stored type."""
    run = _checked(spark, data_dir)
    frames = [type_violations(run.outcomes[j.name].ready, j.contract, j.name) for j in _LOADED_JOBS]
    return _union(frames)


def required_null_violations(spark, data_dir):
    """Nulls in required columns of the first run's batches, catalogs included."""
    run = _checked(spark, data_dir)
    frames = [null_violations(run.outcomes[j.name].ready, j.contract, j.name) for j in [*CATALOG_JOBS, *_LOADED_JOBS]]
    return _union(frames)


def duplicate_key_violations(spark, data_dir):
    """Repeated primary keys in the catalog batches and among header candidates."""
    exports = read_exports(spark, data_dir)
    run = first_run(spark, exports, CONFIG, CATALOG_JOBS)
    frames = [duplicate_keys(run.outcomes[j.name].ready, j.contract.primary_key, j.name) for j in CATALOG_JOBS]
    frames.append(duplicate_keys(checks.header_key_copies(exports), "IdPortada", HEADER_JOB.name))
    return _union(frames)


def foreign_key_violations(spark, data_dir):
    """References of the first run's batches missing from their catalogs.

    References to the interview header are enforced by the parent check that
    precedes these batches, so only catalog references can be missing here.
    """
    run = _checked(spark, data_dir)
    parents = run.catalog_parents()
    jobs = [JOBS_BY_NAME["dim_municipality"], *_LOADED_JOBS]
    return _union([missing_references(run.outcomes[j.name].ready, j.contract, j.name, parents) for j in jobs])


def pending_orphan_children(spark, data_dir):
    """Child rows held back because their header is not stored."""
    run = _checked(spark, data_dir)
    frames = [
        run.outcomes[j.name].held().groupBy("IdPortada").agg(F.count(F.lit(1)).alias("pending_rows")).select(
            F.lit(j.name).alias("tbl"), "IdPortada", "pending_rows"
        )
        for j in CHILD_JOBS
    ]
    return _union(frames)


def quarantined_rows(spark, data_dir, store_root: str | None = None):
    """Rows that the loads of a store refused, with the reasons; without ``store_root``, those of a first load."""
    store = ParquetStore(spark, store_root or fresh_store_root(spark, "warehouse"))
    if store_root is None:
        WarehouseRun(spark, read_exports(spark, data_dir), store, CONFIG).load_warehouse()
    return quarantine(store)


def option_catalogs(spark, data_dir):
    """Several named code lists cut from the option store in one pass."""
    exports = read_exports(spark, data_dir)
    names = ["department", "municipality", "country", "cause", "input", "machine", "practice"]
    scopes = [(n, CURRENT_QUESTIONNAIRE, CATEGORY_IDS[n]) for n in names] + [("activity", None, CATEGORY_IDS["activity"])]
    return cut_option_catalogs(exports.category_options, scopes)


def tagged_resource_options(spark, data_dir):
    """Input, machinery and practice code lists stacked with a type tag."""
    exports = read_exports(spark, data_dir)
    tags = [(tag, CURRENT_QUESTIONNAIRE, CATEGORY_IDS[cat]) for tag, _, cat in RESOURCE_KINDS]
    return tagged_catalog(exports.category_options, tags)


# -- loading entry points -----------------------------------------------------------------------


def _report(spark: SparkSession, rows, schema: str = LOAD_REPORT_SCHEMA) -> DataFrame:
    return spark.createDataFrame([(t, int(n or 0)) for t, n in rows], schema)


def load_warehouse(spark, data_dir, store_root: str | None = None, skip_catalogs: bool = False,
                   snapshot_root: str | None = None, catalog_files: str | None = None):
    """Load all seventeen tables into a store (a fresh one by default); rows appended per table.

    With ``snapshot_root`` the exports are copied there first and only the copy is read, so that
    exports which change during the load don't alter it.  ``catalog_files`` is a folder with the
    static catalogs as JSON files; they are read into the snapshot, too.
    """
    if catalog_files and not snapshot_root:
        raise ValueError("catalog_files needs a snapshot_root")
    if snapshot_root:
        lists = read_catalog_files(spark, catalog_files, sorted(STATIC_CATALOGS.values())) if catalog_files else None
        stage_exports(spark, data_dir, snapshot_root, lists)
        data_dir = snapshot_root
    root = store_root or fresh_store_root(spark, "warehouse")
    run = WarehouseRun(spark, read_exports(spark, data_dir), ParquetStore(spark, root), CONFIG)
    return _report(spark, run.load_warehouse(skip_catalogs=skip_catalogs))


def load_catalogs(spark, data_dir, store_root: str | None = None):
    """Load the ten catalogs once and mark them loaded; later calls add nothing."""
    root = store_root or fresh_store_root(spark, "warehouse")
    run = WarehouseRun(spark, read_exports(spark, data_dir), ParquetStore(spark, root), CONFIG)
    return _report(spark, run.load_catalogs())


def load_interview_tables(spark, data_dir, store_root: str | None = None):
    """Load headers and the five child tables; on a fresh store the catalogs are loaded first."""
    root = store_root or fresh_store_root(spark, "warehouse")
    store = ParquetStore(spark, root)
    exports = read_exports(spark, data_dir)
    WarehouseRun(spark, exports, store, CONFIG).load_catalogs()
    run = WarehouseRun(spark, exports, store, CONFIG)
    return _report(spark, run.load_interview_tables())


def resume_interrupted_load(spark, data_dir, stop_after: str = "sowing_plan"):
    """Stop a first load after ``stop_after``, rerun it, and report each table's rows afterwards."""
    root = fresh_store_root(spark, "warehouse")
    store = ParquetStore(spark, root)
    exports = read_exports(spark, data_dir)
    totals: dict[str, int] = {j.name: 0 for j in ALL_JOBS}
    try:
        first = WarehouseRun(spark, exports, store, CONFIG)
        for name, n in first.load_warehouse(stop_after=stop_after):
            totals[name] += int(n or 0)
    except LoadInterrupted:
        for name, outcome in first.outcomes.items():
            totals[name] += int(outcome.accepted or 0)
    second = WarehouseRun(spark, exports, store, CONFIG)
    for name, n in second.load_warehouse():
        totals[name] += int(n or 0)
    return spark.createDataFrame([(j.name, totals[j.name]) for j in ALL_JOBS], TOTALS_SCHEMA)


def run_table_job(spark, data_dir, store_root: str | None = None):
    """Run a user-defined table job (latest visit outcome per registered interview) twice on one store.

    The second run finds every key stored and adds nothing; the result is the
    stored table.
    """
    from surco.plans.custom import VISIT_OUTCOME_JOB
    from surco.plans.custom import run_table_job as run_job

    store = ParquetStore(spark, store_root or fresh_store_root(spark, "custom-job"))
    exports = read_exports(spark, data_dir)
    for _ in range(2):
        run_job(spark, exports, store, VISIT_OUTCOME_JOB, CONFIG)
    return store.read(VISIT_OUTCOME_JOB.contract.table, VISIT_OUTCOME_JOB.contract.schema)


def stage_raw_exports(spark, data_dir, snapshot_root: str | None = None):
    """Validate the twelve exports, write the snapshot that a run's jobs read, and report rows per table."""
    counts = stage_exports(spark, data_dir, snapshot_root or fresh_store_root(spark, "snapshot"))
    return spark.createDataFrame(list(counts.items()), "source string, rows bigint")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out



# -- streaming entry points -----------------------------------------------------------------------


def _stream_dirs(spark, purpose: str) -> tuple[str, str]:
    root = fresh_store_root(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def stream_completion_counts(spark, data_dir):
    """Run the running-count stream over the export folder until caught up; the final counts."""
    from surco.streaming.ingest import COUNTS_SCHEMA, VersionedTable, completion_counts_stream

    sink, ckpt = _stream_dirs(spark, "completion-stream")
    completion_counts_stream(spark, data_dir, sink, ckpt, pattern="responses.parquet")
    return VersionedTable(spark, sink, COUNTS_SCHEMA).read()


def stream_interview_ingest(spark, data_dir):
    """Run the header stream over the export folder until caught up; the header table it keeps."""
    from surco.streaming.ingest import header_table, interview_header_stream

    sink, ckpt = _stream_dirs(spark, "header-stream")
    interview_header_stream(spark, data_dir, read_exports(spark, data_dir), sink, ckpt, CONFIG, pattern="responses.parquet")
    return header_table(spark, sink).read()


def _stream_child(spark, data_dir, stream, contract):
    """Run the header stream, then a child table's, until caught up; the child rows written."""
    from surco.streaming.ingest import child_rows, interview_header_stream

    exports = read_exports(spark, data_dir)
    header_sink, header_ckpt = _stream_dirs(spark, "header-stream")
    interview_header_stream(spark, data_dir, exports, header_sink, header_ckpt, CONFIG, pattern="responses.parquet")
    sink, ckpt = _stream_dirs(spark, "child-stream")
    stream(spark, data_dir, exports, header_sink, sink, ckpt, CONFIG, pattern="responses.parquet")
    return child_rows(spark, contract, header_sink, sink)


def stream_child_ingest(spark, data_dir):
    """Run the header stream, then the cause stream, until caught up; the cause rows written."""
    from surco.streaming.ingest import cause_stream

    return _stream_child(spark, data_dir, cause_stream, T.CAUSA_SIEMBRA)


def stream_resource_ingest(spark, data_dir):
    """Run the header stream, then that of inputs, machines and practices, until caught up; the rows written."""
    from surco.streaming.ingest import resource_stream

    return _stream_child(spark, data_dir, resource_stream, T.INSPRACTMAQ_SIEMBRA)
