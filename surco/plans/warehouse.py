"""Running table jobs against a store: insert-only loads with parent checks and quarantine.

For each job, in dependency order (catalogs, producers, headers, children):

1. build the batch from the exports and the store's current catalogs;
2. keep rows whose load key is not stored yet (``left_anti``; only the key is
   compared, so stored rows are never rewritten and a second run adds nothing);
3. for child tables, hold back rows whose interview header is not stored
   (they are rebuilt from the exports and load on a later run); both checks look
   at an interview's export where they can, before it becomes many rows;
4. conform the rest to the stored types and split accepted from refused rows;
5. append both in one write (see :class:`surco.sources.store.ParquetStore`).

The same code runs against a :class:`surco.sources.store.PlannedStore`, which
records the appends as lazy DataFrames: that is the plan of a first run on an
empty store, used by the reports and checks without writing anything.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surco.functions import completed
from surco.operators.frames import union_all
from surco.operators.integrity import TableContract, conform, stamp_defaults
from surco.operators.lookups import missing_parent, new_rows, require_parent
from surco.plans import tables as T
from surco.plans.jobs import (
    ALL_JOBS,
    CATALOG_JOBS,
    CHILD_JOBS,
    HEADER_JOB,
    INTERVIEW_JOBS,
    PRODUCER_JOB,
    JobContext,
    TableJob,
)
from surco.plans.survey import SurveyConfig
from surco.sources.exports import Exports
from surco.sources.store import PlannedStore, new_run_id

CATALOGS_LOADED = "catalogs_loaded"


class LoadInterrupted(RuntimeError):
    """Raised when a run is asked to stop after a given job (used to exercise restarts)."""


class CatalogsNotLoaded(RuntimeError):
    """Interview tables need the catalogs to be loaded first."""


@dataclass
class JobOutcome:
    """Frames and counts of one job in one run.

    ``ready`` is the batch after the insert-only and parent checks and before
    the quarantine; ``held()`` the child rows waiting for their header;
    ``checked`` the typed rows with their refusal reasons.
    """

    job: TableJob
    ready: DataFrame
    held: Callable[[], DataFrame] | None
    checked: DataFrame
    accepted: int | None = None
    refused: int | None = None

    @property
    def stored_rows(self) -> DataFrame:
        return self.checked.where(F.size("reasons") == 0).select(*self.job.contract.names)

    @property
    def refused_rows(self) -> DataFrame:
        return self.checked.where(F.size("reasons") > 0)


@dataclass
class WarehouseRun:
    """One run of table jobs over one set of exports against one store."""

    spark: SparkSession
    exports: Exports
    store: object
    config: SurveyConfig = field(default_factory=SurveyConfig)
    run_id: str = field(default_factory=new_run_id)
    outcomes: dict[str, JobOutcome] = field(default_factory=dict)
    parallel_jobs: int = 4
    _parents: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @property
    def context(self) -> JobContext:
        return JobContext(self.exports, self.store, self.config)

    def catalog_parents(self, contract: TableContract | None = None) -> dict[str, DataFrame]:
        """Stored catalogs (those ``contract`` references, or all), each read once per run.

        A catalog is read again only after its own job appended to it.
        """
        tables = [c.table for c in T.CATALOG_CONTRACTS.values()]
        if contract is not None:
            wanted = {c.references[0] for c in contract.columns if c.references}
            tables = [t for t in tables if t in wanted]
        for t in tables:
            if t not in self._parents:
                self._parents[t] = self.store.read(t, T.ALL_CONTRACTS[t].schema)
        return {t: self._parents[t] for t in tables}

    def run_job(self, job: TableJob, shared: DataFrame | None = None) -> JobOutcome:
        """Run one job; ``shared`` holds the exports that :meth:`exports_with_header` gives for it and others."""
        contract = job.contract
        held = None
        if contract.parent:
            rows = self.child_rows(job)
            held = partial(rows, missing_parent)
            ready = rows(require_parent) if shared is None else job.build(replace(self.context, completed=shared.where(F.col(job.name).isNull())))
        else:
            ready = job.build(self.context)
            if contract.load_key:
                ready = new_rows(ready, self.store.read(contract.table, contract.schema), contract.load_key)
        batch = conform(ready, contract, self.catalog_parents(contract))
        quarantined = self.store.read_refused(contract.table, batch.schema)
        compare = not quarantined.isEmpty()
        if compare:
            batch.persist(StorageLevel.DISK_ONLY)  # its accepted and refused rows are read apart
        try:
            checked = without_quarantined(batch, quarantined) if compare else batch
            result = self.store.write_batch(
                contract.table, checked, F.size("reasons") == 0, f"{self.run_id}-{job.name}", key=contract.load_key
            )
        finally:
            if compare:
                batch.unpersist()
        outcome = JobOutcome(job, ready, held, checked, result.accepted, result.refused)
        self.outcomes[job.name] = outcome
        self._parents.pop(contract.table, None)
        return outcome

    def child_rows(self, job: TableJob) -> Callable[[Callable[[DataFrame, DataFrame, str], DataFrame]], DataFrame]:
        """A function that gives the job's rows whose key is not stored now, as another one chooses them by the headers stored now."""
        contract, (parent_table, parent_key) = job.contract, job.contract.parent
        stored = self.store.read(contract.table, contract.schema)
        parent = self.store.read(parent_table, T.ALL_CONTRACTS[parent_table].schema)

        def build(by_parent: Callable[[DataFrame, DataFrame, str], DataFrame]) -> DataFrame:
            def chosen(rows: DataFrame, key: str) -> DataFrame:
                fresh = new_rows(rows, stored.select(F.col(contract.load_key).alias(key)), key)
                return by_parent(fresh, parent.select(F.col(parent_key).alias(key)), key)

            if job.per_interview:
                return job.build(replace(self.context, choose=lambda rows: chosen(rows, "interview__id")))
            return chosen(job.build(self.context), contract.load_key)

        return build

    def exports_with_header(self, jobs: list[TableJob]) -> DataFrame:
        """Completed exports whose header is stored now, with the answers that ``jobs`` read.

        A column named like each job is null where its table lacks the interview.  Exports, headers and
        stored interviews meet once here, instead of once for every job.
        """
        key = "interview__id"
        rows = self.exports.responses.where(completed()).select(key, *dict.fromkeys(c for job in jobs for c in job.answers))
        parent_table, parent_key = jobs[0].contract.parent
        parent = self.store.read(parent_table, T.ALL_CONTRACTS[parent_table].schema)
        rows = require_parent(rows, parent.select(F.col(parent_key).alias(key)), key)
        stored = union_all([
            self.store.read(job.contract.table, job.contract.schema).select(F.col(job.contract.load_key).alias(key), F.lit(job.name).alias("job"))
            for job in jobs
        ])
        having = stored.groupBy(key).agg(*[F.bool_or(F.when(F.col("job") == job.name, True)).alias(job.name) for job in jobs])
        rows = rows.join(having, key, "left")
        return rows.where(reduce(Column.__or__, [F.col(job.name).isNull() for job in jobs]))

    def run_layer(self, layer: list[TableJob]) -> list[JobOutcome]:
        """Run independent jobs at the same time; those that read answers per interview share one choice of exports."""
        sharing = [job for job in layer if job.per_interview and job.answers and job.contract.parent == layer[0].contract.parent]
        shared = self.exports_with_header(sharing).persist(StorageLevel.DISK_ONLY) if len(sharing) > 1 else None
        try:
            with ThreadPoolExecutor(max_workers=min(self.parallel_jobs, len(layer))) as pool:
                return list(pool.map(lambda job: self.run_job(job, shared if job in sharing else None), layer))
        finally:
            if shared is not None:
                shared.unpersist()

    def run_jobs(self, jobs: list[TableJob], stop_after: str | None = None) -> list[tuple[str, int | None]]:
        """Run ``jobs`` (given in load order); rows added per job, in that order.

        Jobs that read none of each other's tables run at the same time, each
        submitting its own Spark jobs from a driver thread, so small catalog
        loads and the five child tables overlap instead of queueing.  With
        ``stop_after`` the jobs run one by one and the run stops right after
        that job, as a crash would.
        """
        if stop_after is not None or self.parallel_jobs <= 1:
            report = []
            for job in jobs:
                outcome = self.run_job(job)
                report.append((job.name, outcome.accepted))
                if stop_after == job.name:
                    raise LoadInterrupted(f"stopped after {job.name}")
            return report
        accepted: dict[str, int | None] = {}
        for layer in dependency_layers(jobs):
            accepted.update({job.name: o.accepted for job, o in zip(layer, self.run_layer(layer))})
        return [(job.name, accepted[job.name]) for job in jobs]

    def load_catalogs(self, stop_after: str | None = None) -> list[tuple[str, int | None]]:
        """Load the ten catalogs once; the mark set afterwards makes later calls no-ops."""
        if self.store.has_mark(CATALOGS_LOADED):
            return []
        report = self.run_jobs(CATALOG_JOBS, stop_after)
        self.store.set_mark(CATALOGS_LOADED)
        return report

    def load_interview_tables(self, stop_after: str | None = None) -> list[tuple[str, int | None]]:
        """Headers first, then the five child tables, so children see this call's headers."""
        if not self.store.has_mark(CATALOGS_LOADED):
            raise CatalogsNotLoaded("load the catalogs before the interview tables")
        return self._run_interview_jobs(stop_after)

    def _run_interview_jobs(self, stop_after: str | None) -> list[tuple[str, int | None]]:
        """The interview tables, and the log of answered interviews, which is not reported."""
        return self.run_jobs([*INTERVIEW_JOBS, answered_log_job()], stop_after)[: len(INTERVIEW_JOBS)]

    def load_warehouse(self, skip_catalogs: bool = False, stop_after: str | None = None) -> list[tuple[str, int | None]]:
        """The whole run: catalogs (unless skipped or already loaded), producers, headers, children."""
        report = []
        if not skip_catalogs:
            report += self.load_catalogs(stop_after)
        report += self.run_jobs([PRODUCER_JOB], stop_after)
        report += self._run_interview_jobs(stop_after)
        return report


def without_quarantined(checked: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Leave out refused rows that an earlier run put into the quarantine, as often as they are there."""
    refused = F.size("reasons") > 0
    return checked.where(~refused).unionByName(checked.where(refused).exceptAll(quarantined))


def dependency_layers(jobs: list[TableJob]) -> list[list[TableJob]]:
    """Split jobs given in load order into layers; a job follows every listed job writing a table it reads.

    A job reads the catalogs its contract references and, for child tables,
    its parent table.  Jobs in one layer are independent of each other.
    """
    writer = {job.contract.table: job.name for job in jobs}
    level: dict[str, int] = {}
    for job in jobs:
        before = [level[writer[t]] for t in _reads(job) if t in writer and writer[t] in level]
        level[job.name] = 1 + max(before, default=-1)
    layers: list[list[TableJob]] = [[] for _ in range(1 + max(level.values(), default=-1))]
    for job in jobs:
        layers[level[job.name]].append(job)
    return layers


def _reads(job: TableJob) -> set[str]:
    reads = {c.references[0] for c in job.contract.columns if c.references}
    if job.contract.parent:
        reads.add(job.contract.parent[0])
    reads.discard(job.contract.table)
    return reads


def jobs_needed(target: TableJob, jobs: list[TableJob] | None = None) -> list[TableJob]:
    """``target`` and every job writing a table it reads, directly or through those jobs, in load order."""
    jobs = jobs or ALL_JOBS
    writer = {job.contract.table: job for job in jobs}
    wanted = {target.name}
    pending = [target]
    while pending:
        for table in _reads(pending.pop()):
            job = writer.get(table)
            if job is not None and job.name not in wanted:
                wanted.add(job.name)
                pending.append(job)
    ordered = [job for job in jobs if job.name in wanted and job.name != target.name]
    return [*ordered, target]


def first_run(spark: SparkSession, exports: Exports, config: SurveyConfig | None = None, jobs: list[TableJob] | None = None) -> WarehouseRun:
    """Plan a first full run on an empty store without writing: every job's frames, lazily.

    ``jobs`` defaults to all seventeen in load order; a custom list must still
    put catalogs before the jobs that read them and headers before children.
    """
    run = WarehouseRun(spark, exports, PlannedStore(spark), config or SurveyConfig())
    for job in jobs or ALL_JOBS:
        run.run_job(job)
    return run


def answered_log_job(now: _dt.datetime | None = None) -> TableJob:
    """The job that logs every stored header which the log lacks, all with one load time (``now``, else the local time)."""
    stamp = F.lit((now or _dt.datetime.now()).isoformat(sep=" ")).cast("timestamp_ntz")

    def build(ctx: JobContext) -> DataFrame:
        return stamp_defaults(ctx.stored(T.PORTADA).select("IdPortada"), {"creado_el": stamp})

    return TableJob("answered_interview_log", T.ENCUESTAS_CONTESTADAS, build)


def quarantine(store) -> DataFrame:
    """Rows that loads into ``store`` refused: ``tbl`` (the writing job), ``row_key`` and ``reasons``."""
    schema = StructType(T.PORTADA.checked_schema.fields[-2:])
    frames = [store.read_refused(job.contract.table, schema).select(F.lit(job.name).alias("tbl"), "row_key", "reasons") for job in ALL_JOBS]
    return reduce(DataFrame.unionByName, frames)


def checked_batches(spark: SparkSession, exports: Exports, store, config: SurveyConfig | None = None) -> WarehouseRun:
    """The batches of a first load, to be checked: ``outcomes`` as :func:`first_run` plans them.

    Catalogs and headers are loaded into ``store``, an empty one, first.  The child batches read
    the stored headers, so that no plan holds more than one job.
    """
    loaded = WarehouseRun(spark, exports, store, config or SurveyConfig())
    loaded.load_catalogs()
    loaded.run_jobs([HEADER_JOB])
    run = first_run(spark, exports, config, CATALOG_JOBS)
    run.store.tables = {c.table: [store.read(c.table, c.schema)] for c in T.CATALOG_CONTRACTS.values()}
    run._parents.clear()
    for job in (PRODUCER_JOB, HEADER_JOB):
        run.run_job(job)
    run.store.tables[T.PORTADA.table] = [store.read(T.PORTADA.table, T.PORTADA.schema)]
    for job in CHILD_JOBS:
        run.run_job(job)
    return run


def load_batches(spark: SparkSession, batches: list[Exports], store, config: SurveyConfig | None = None) -> dict[str, int]:
    """Run the whole load once per arriving batch, in order, on one store; total rows added per job.

    Catalogs load with the first batch and are skipped afterwards; child rows
    held for a missing header load in the batch where the header appears.
    """
    totals = {job.name: 0 for job in ALL_JOBS}
    for exports in batches:
        run = WarehouseRun(spark, exports, store, config or SurveyConfig())
        for name, added in run.load_warehouse():
            totals[name] += int(added or 0)
    return totals
