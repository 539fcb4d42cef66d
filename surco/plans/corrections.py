"""Bring loaded tables into line with corrected exports.

Loads only insert, so an export that was corrected or withdrawn after its load
stays as it was.  A correction builds producers, headers and child tables anew
from the current exports, beside the store and with its catalogs, compares both
versions row by row and puts a new version in the place of those keys only that
differ.  Every table is corrected in one commit; an interrupted correction is
simply run again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surco.plans import tables as T
from surco.plans.jobs import INTERVIEW_JOBS, PRODUCER_JOB, TableJob
from surco.plans.survey import SurveyConfig
from surco.plans.warehouse import WarehouseRun
from surco.sources.exports import Exports
from surco.sources.store import ParquetStore, fresh_store_root, new_run_id

CORRECTED_JOBS = [PRODUCER_JOB, *INTERVIEW_JOBS]
REPORT_SCHEMA = "table string, added bigint, removed bigint, changed bigint, total_rows bigint"


class RebuiltStore(ParquetStore):
    """An empty store that has the catalogs of another one."""

    def __init__(self, base: ParquetStore, root: str):
        super().__init__(base.spark, root)
        self.base = base

    def read(self, table: str, schema: StructType) -> DataFrame:
        return (self.base if table in T.CATALOG_CONTRACTS else super()).read(table, schema)

    def has_mark(self, name: str) -> bool:
        return self.base.has_mark(name)


def checked_rows(store: ParquetStore, job: TableJob) -> DataFrame:
    """All rows that a store holds of a table, refused ones with their reasons."""
    table, schema = job.contract.table, job.contract.checked_schema
    return store.read(table, schema).unionByName(store.read_refused(table, schema))


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose rows differ: ``row_key``, whether rows were and are stored, and whether the stored ones differ.

    Versions are compared by two 64-bit hashes of each row, summed per key: new rows less old ones.  So a
    task holds a few numbers for a key, however many rows it has.  A change stays unseen only if both sums
    agree by chance, about once in 2^128 changes.  Null equals null.
    """
    rows = before.withColumn("is_new", F.lit(False)).unionByName(after.withColumn("is_new", F.lit(True)))
    # A hash passes over nulls, so it also takes which columns are null.
    content = [*after.columns, *[F.col(c).isNull() for c in after.columns]]
    hashes = {f"hash{seed}": F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)") for seed in (1, 2)}
    hashed = rows.select(
        "row_key",
        "is_new",
        (F.size("reasons") == 0).alias("stored"),
        *[F.when(F.col("is_new"), h).otherwise(-h).alias(name) for name, h in hashes.items()],
    )
    stored = F.col("stored")
    return (
        hashed.groupBy("row_key")
        .agg(
            F.bool_or(stored & ~F.col("is_new")).alias("was_stored"),
            F.bool_or(stored & F.col("is_new")).alias("is_stored"),
            reduce(Column.__or__, [F.sum(F.when(stored, F.col(h)).otherwise(0)) != 0 for h in hashes]).alias("stored_differ"),
            reduce(Column.__or__, [F.sum(h) != 0 for h in hashes]).alias("differ"),
        )
        .where("differ")
    )


def correct_table(store: ParquetStore, rebuilt: ParquetStore, job: TableJob, run_id: str) -> tuple[int, int, int]:
    """Correct one table; how many keys were added, removed and changed."""
    after = checked_rows(rebuilt, job)
    scratch = f"{rebuilt.root}/_changes/{job.name}"
    changed_keys(checked_rows(store, job), after).write.parquet(scratch)
    changes = store.spark.read.parquet(scratch)
    both = F.col("was_stored") & F.col("is_stored")
    total, added, removed, changed = changes.agg(
        F.count(F.lit(1)),
        F.count_if(F.col("is_stored") & ~F.col("was_stored")),
        F.count_if(F.col("was_stored") & ~F.col("is_stored")),
        F.count_if(both & F.col("stored_differ")),
    ).first()
    if total:
        keys = changes.select(F.col("row_key").alias("changed_key"))
        rows = after.join(keys, F.col("row_key").eqNullSafe(F.col("changed_key")), "left_semi")
        store.correct(job.contract.table, rows, F.size("reasons") == 0, changes, f"{run_id}-{job.name}")
    return added, removed, changed


def apply_corrections(
    spark: SparkSession, exports: Exports, store: ParquetStore, config: SurveyConfig | None = None, parallel_tables: int = 4
) -> DataFrame:
    """Correct producers, headers and the five child tables from ``exports``; one row per table job.

    Afterwards these tables and their quarantines hold what a first load of ``exports`` with
    the stored catalogs writes.  ``added``, ``removed`` and ``changed`` count keys (producers or
    interviews), ``total_rows`` the table's rows afterwards.  Correcting again changes nothing.
    """
    rebuilt = RebuiltStore(store, fresh_store_root(spark, "rebuilt"))
    run = WarehouseRun(spark, exports, rebuilt, config or SurveyConfig())
    totals = dict(run.run_jobs(CORRECTED_JOBS))
    run_id = new_run_id()
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        counts = list(pool.map(lambda job: correct_table(store, rebuilt, job, run_id), CORRECTED_JOBS))
    return spark.createDataFrame([(job.name, *map(int, c), int(totals[job.name])) for job, c in zip(CORRECTED_JOBS, counts)], REPORT_SCHEMA)
