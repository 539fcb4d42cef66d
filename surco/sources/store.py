"""Warehouse stores: where table jobs read current contents and append batches.

:class:`ParquetStore` keeps one folder per table.  Every append of a job is
its own batch folder, written by one Spark job whose output is partitioned by
``load_outcome`` (``ok`` rows are the table's rows, ``refused`` rows are the
quarantine with their reasons).  Spark's file committer writes ``_SUCCESS``
only after every task's files are in place, and readers only read batch
folders holding it, so an append is all-or-nothing: a run killed mid-write
leaves a folder without ``_SUCCESS`` that no reader sees, and a rerun needs no
cleanup.  Storing the accepted rows and the quarantine in the same job also
means the batch plan is computed once.

A correction is a batch too: besides rows it holds the keys whose earlier rows
no longer count (``removed``), and readers leave those out.  So a correction is
as large as what it changes, and commits as a whole.

:class:`PlannedStore` holds the same appends as lazy DataFrames without
writing anything; running the jobs against it gives the plan of "a first run
on an empty store" that reports and checks build on.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

OUTCOME = "load_outcome"
ACCEPTED = "ok"
REFUSED = "refused"
REMOVED = "removed"
#: Every stored row carries its key as text.
ROW_KEY = "row_key"
#: Most of a stored table is interview ids, equal in neighbouring rows; zstd stores them in a fraction of the default's space.
COMPRESSION = "zstd"


@dataclass
class BatchResult:
    """Rows accepted and refused by one append (``None`` when not counted)."""

    accepted: int | None
    refused: int | None


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty typed frame the optimizer knows is empty.

    ``LIMIT 0`` becomes an empty local relation during optimisation, so joins,
    anti-joins and unions against a table that does not exist yet are removed
    from the plan instead of being executed as shuffles over nothing.
    """
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).limit(0)


def new_run_id() -> str:
    """Sortable, unique id for one run's batch folders."""
    return _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class ParquetStore:
    """Insert-only warehouse of Parquet tables under ``root`` (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -------------------------------------------------------------
    def committed_batches(self, table: str) -> list[str]:
        fs, base = _hadoop_fs(self.spark, f"{self.root}/{table}")
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            if not status.isDirectory():
                continue
            name = status.getPath().getName()
            if name.startswith("_") or name.startswith("."):
                continue
            jvm = self.spark.sparkContext._jvm
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(status.getPath().toString())
        return sorted(out)

    def _read_outcome(self, table: str, schema: StructType, outcome: str) -> DataFrame:
        """Rows of all batches, without those whose key a later batch removed."""
        jvm = self.spark.sparkContext._jvm
        fs, _ = _hadoop_fs(self.spark, self.root)
        stretches: list[list[str]] = [[]]
        removed: list[str] = []
        for batch in self.committed_batches(table):
            leaf = {o: jvm.org.apache.hadoop.fs.Path(batch, f"{OUTCOME}={o}") for o in (outcome, REMOVED)}
            if fs.exists(leaf[REMOVED]):
                removed.append(leaf[REMOVED].toString())
                stretches.append([])
            if fs.exists(leaf[outcome]):
                stretches[-1].append(leaf[outcome].toString())
        names = [f.name for f in schema.fields]
        stored = schema if ROW_KEY in names else StructType([*schema.fields, StructField(ROW_KEY, StringType())])
        frames = []
        for number, paths in enumerate(stretches):
            if not paths:
                continue
            rows = self.spark.read.schema(stored).parquet(*paths)
            if removed[number:]:
                gone = self.spark.read.schema(f"{ROW_KEY} string").parquet(*removed[number:]).select(F.col(ROW_KEY).alias("gone"))
                rows = rows.join(gone, F.col(ROW_KEY).eqNullSafe(F.col("gone")), "left_anti")
            frames.append(rows.select(*names))
        return reduce(DataFrame.unionByName, frames) if frames else empty_frame(self.spark, schema)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Current rows of ``table`` (an empty typed frame before the first append)."""
        return self._read_outcome(table, schema, ACCEPTED)

    def read_refused(self, table: str, schema: StructType) -> DataFrame:
        """Quarantined rows of ``table`` with their reasons."""
        return self._read_outcome(table, schema, REFUSED)

    def read_batch(self, table: str, schema: StructType, run_id: str) -> DataFrame:
        """The rows that one batch appended to ``table``; none if it was empty."""
        fs, path = _hadoop_fs(self.spark, f"{self.root}/{table}/{run_id}/{OUTCOME}={ACCEPTED}")
        return self.spark.read.schema(schema).parquet(path.toString()) if fs.exists(path) else empty_frame(self.spark, schema)

    # -- writing -------------------------------------------------------------
    def write_batch(self, table: str, rows: DataFrame, accepted: F.Column, run_id: str, key: str | None = None) -> BatchResult:
        """Append ``rows``: those where ``accepted`` holds go to the table, the rest to its quarantine.

        Counts come from an :class:`Observation` taken during the write, so the
        figures describe exactly what was written.  An empty batch leaves no
        folder behind.  ``key`` is not needed here: the batch folder commits
        as a whole.
        """
        path = f"{self.root}/{table}/{run_id}"
        obs = Observation(f"append_{table}_{run_id}".replace("-", "_"))
        tagged = rows.withColumn(OUTCOME, F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REFUSED)))
        observed = tagged.observe(
            obs,
            F.count_if(F.col(OUTCOME) == ACCEPTED).alias("accepted"),
            F.count_if(F.col(OUTCOME) == REFUSED).alias("refused"),
        )
        observed.write.mode("errorifexists").partitionBy(OUTCOME).parquet(path, compression=COMPRESSION)
        counts = obs.get
        result = BatchResult(int(counts.get("accepted") or 0), int(counts.get("refused") or 0))
        if result.accepted == 0 and result.refused == 0:
            fs, p = _hadoop_fs(self.spark, path)
            fs.delete(p, True)
        return result

    def correct(self, table: str, rows: DataFrame, accepted: F.Column, keys: DataFrame, run_id: str) -> None:
        """Put ``rows`` in the place of all that the table and its quarantine hold of ``keys`` (column ``row_key``)."""
        tagged = rows.withColumn(OUTCOME, F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REFUSED)))
        gone = keys.select(ROW_KEY, F.lit(REMOVED).alias(OUTCOME))
        both = tagged.unionByName(gone, allowMissingColumns=True)
        both.write.mode("errorifexists").partitionBy(OUTCOME).parquet(f"{self.root}/{table}/{run_id}", compression=COMPRESSION)

    # -- marks ---------------------------------------------------------------
    def has_mark(self, name: str) -> bool:
        fs, p = _hadoop_fs(self.spark, f"{self.root}/_marks/{name}")
        return bool(fs.exists(p))

    def set_mark(self, name: str) -> None:
        fs, p = _hadoop_fs(self.spark, f"{self.root}/_marks/{name}")
        fs.create(p, True).close()


@dataclass
class PlannedStore:
    """In-plan store: appends are remembered as lazy DataFrames, nothing is written."""

    spark: SparkSession
    tables: dict[str, list[DataFrame]] = field(default_factory=dict)
    refused: dict[str, list[DataFrame]] = field(default_factory=dict)
    marks: set[str] = field(default_factory=set)

    def read(self, table: str, schema: StructType) -> DataFrame:
        frames = self.tables.get(table)
        if not frames:
            return empty_frame(self.spark, schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*[f.name for f in schema.fields])

    def read_refused(self, table: str, schema: StructType) -> DataFrame:
        frames = self.refused.get(table)
        if not frames:
            return empty_frame(self.spark, schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*[f.name for f in schema.fields])

    def write_batch(self, table: str, rows: DataFrame, accepted: F.Column, run_id: str, key: str | None = None) -> BatchResult:
        self.tables.setdefault(table, []).append(rows.where(accepted))
        self.refused.setdefault(table, []).append(rows.where(~accepted))
        return BatchResult(None, None)

    def has_mark(self, name: str) -> bool:
        return name in self.marks

    def set_mark(self, name: str) -> None:
        self.marks.add(name)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and scratch tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set, as in a local session, a fresh local folder is made and
    registered as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    import tempfile

    local = tempfile.mkdtemp(prefix="surco-work-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_store_root(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared work folder for one run of ``purpose``."""
    return f"{shared_work_dir(spark)}/{purpose}-{new_run_id()}"
