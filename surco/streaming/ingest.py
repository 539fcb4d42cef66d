"""Structured Streaming jobs over export files as they arrive.

All read the interview export folder with ``readStream`` (new Parquet
files become new micro-batches), keep their progress in a checkpoint folder,
and write through ``foreachBatch`` into versioned Parquet folders: a
micro-batch ``n`` writes version ``n`` with ``overwrite``, so a batch replayed
after a failure rewrites the same version and the result is exactly-once.
Readers take the highest version whose ``_SUCCESS`` marker exists.

* :func:`completion_counts_stream` is a stateful aggregation per (day,
  department).  Its state is bounded by the calendar and the department list,
  not by the number of interviews, so every late row still updates its day.
* :func:`interview_header_stream` keeps, per interview, the preferred export
  seen so far (the same ordering as the batch header job) in the streaming
  aggregation state, and upserts the changed headers into the header table.
  That table lies in hash buckets, and a micro-batch rewrites those it touches.
* :func:`cause_stream` and :func:`resource_stream` build rows of a child table
  from each micro-batch and hold those whose header is not stored yet.  The end
  of a run releases what has its header by then, without waiting for new files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surco.functions import completed
from surco.operators.frames import dedupe_by_key
from surco.operators.integrity import TableContract, conform
from surco.plans import tables as T
from surco.plans.jobs import CATALOG_JOBS, JOBS_BY_NAME, JobContext, TableJob, header_rows, place_order
from surco.plans.survey import SurveyConfig
from surco.plans.warehouse import first_run
from surco.sources.exports import Exports
from surco.sources.schemas import RESPONSES
from surco.sources.store import COMPRESSION, _hadoop_fs


def read_export_stream(spark: SparkSession, folder: str, pattern: str = "responses*.parquet", max_files: int | None = None) -> DataFrame:
    """Stream the interview exports landing in ``folder``: the files that match ``pattern``.

    Where ``pattern`` names a folder in it, such as a table written in several part files,
    that folder's files are streamed.
    """
    fs, path = _hadoop_fs(spark, f"{folder}/{pattern}")
    if "*" not in pattern and fs.exists(path) and fs.getFileStatus(path).isDirectory():
        folder, pattern = f"{folder}/{pattern}", "*.parquet"
    reader = spark.readStream.schema(RESPONSES).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


@dataclass
class VersionedTable:
    """A table rewritten as one numbered version per micro-batch."""

    spark: SparkSession
    root: str
    schema: StructType

    def _versions(self) -> list[int]:
        fs, base = _hadoop_fs(self.spark, self.root)
        if not fs.exists(base):
            return []
        out = []
        jvm = self.spark.sparkContext._jvm
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame:
        """The latest committed version (older than ``before`` if given); empty when none."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={versions[-1]}")

    def read_all(self, before: int | None = None) -> DataFrame:
        """All committed versions (older than ``before``) together, for tables kept as an append log."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/v={v}" for v in versions])

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.root}/v={version}", compression=COMPRESSION)


@dataclass
class BucketedTable:
    """A table upserted by key, in hash buckets: a version holds only the buckets that it changed."""

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    buckets: int = 64
    written: list[int] = field(default_factory=list)

    def _folders(self, path: str, name: str) -> list[int]:
        """Numbers of the folders ``name=<number>`` at a path."""
        fs, base = _hadoop_fs(self.spark, path)
        found = [f.getPath().getName() for f in fs.listStatus(base)] if fs.exists(base) else []
        return sorted(int(f.removeprefix(f"{name}=")) for f in found if f.startswith(f"{name}="))

    def _newest(self, before: int | None) -> dict[int, int]:
        """The committed version to read each bucket from."""
        newest = {}
        for version in self._folders(self.root, "v"):
            fs, done = _hadoop_fs(self.spark, f"{self.root}/v={version}/_SUCCESS")
            if (before is None or version < before) and fs.exists(done):
                newest |= dict.fromkeys(self._folders(f"{self.root}/v={version}", "bucket"), version)
        return newest

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Current rows (as of the versions older than ``before``), of all or some buckets."""
        paths = [f"{self.root}/v={v}/bucket={b}" for b, v in self._newest(before).items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).where(F.col(self.key).isNotNull())

    def upsert(self, keys: DataFrame, rows: DataFrame, version: int) -> None:
        """Put ``rows`` in the place of all rows with ``keys`` (one column, named as the table's key)."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [r.bucket for r in keys.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        kept = self.read(version, touched).join(keys, self.key, "left_anti")
        # A row without a key stands in every bucket, so that one which lost all its rows is written too.
        marks = self.spark.createDataFrame([(b,) for b in touched], "bucket int")
        both = kept.unionByName(rows.select(*self.schema.names)).withColumn("bucket", bucket).unionByName(marks, allowMissingColumns=True)
        both.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/v={version}", compression=COMPRESSION)
        self._clean_up(version)
        self.written.append(version)

    def _clean_up(self, version: int) -> None:
        """Delete buckets written in this run that even a repetition of ``version`` would no longer read."""
        newest = self._newest(before=version)
        for old in [v for v in self.written if v < version]:
            buckets = self._folders(f"{self.root}/v={old}", "bucket")
            replaced = [b for b in buckets if newest.get(b) != old]
            for path in [f"{self.root}/v={old}"] if replaced == buckets else [f"{self.root}/v={old}/bucket={b}" for b in replaced]:
                fs, folder = _hadoop_fs(self.spark, path)
                fs.delete(folder, True)
            if replaced == buckets:
                self.written.remove(old)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- running counts -------------------------------------------------------------------------------

COUNTS_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "day", "type": "date", "nullable": True, "metadata": {}},
            {"name": "departamento", "type": "string", "nullable": True, "metadata": {}},
            {"name": "rows", "type": "long", "nullable": True, "metadata": {}},
            {"name": "completed", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def completion_counts(stream: DataFrame) -> DataFrame:
    """Rows and completed rows per interview day and department as exported."""
    return stream.groupBy(F.to_date("fecha_entr").alias("day"), F.col("departamento")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(completed()).alias("completed")
    )


def completion_counts_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, pattern: str = "responses*.parquet", available_now: bool = True):
    """Keep per-day, per-department counts current; each micro-batch writes the complete table.

    Complete output mode suits a result bounded by days x departments; late
    rows update their day because no state is evicted.
    """
    table = VersionedTable(spark, sink, COUNTS_SCHEMA)
    counts = completion_counts(read_export_stream(spark, folder, pattern))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


# -- interview headers ---------------------------------------------------------------------------


def _static_context(spark: SparkSession, exports: Exports, config: SurveyConfig) -> JobContext:
    """A job context whose catalogs are the code lists' current contents (static sides of stream joins)."""
    run = first_run(spark, exports, config, CATALOG_JOBS)
    return JobContext(exports, run.store, config)


def best_headers(stream: DataFrame, static: JobContext) -> DataFrame:
    """Per interview, the preferred export seen so far, as header columns (before conforming)."""
    ctx = JobContext(static.exports.replace(responses=stream), static.store, static.config)
    rows = header_rows(ctx)
    kept = dedupe_by_key(rows, ["IdPortada"], place_order([(F.col("ResultadoEntrevista"), "asc")]))
    return kept.select(*T.PORTADA.names)


def header_table(spark: SparkSession, sink: str) -> BucketedTable:
    """The headers that :func:`interview_header_stream` keeps under ``sink``."""
    return BucketedTable(spark, f"{sink}/headers", T.PORTADA.schema, "IdPortada")


def upsert_headers(headers: BucketedTable, quarantine: BucketedTable, changed: DataFrame, parents: dict, batch_id: int) -> None:
    """Replace the stored header of every changed interview; an unstorable new choice removes it."""
    checked = conform(changed, T.PORTADA, parents).persist()
    accepted, refused = (checked.where(c) for c in (F.size("reasons") == 0, F.size("reasons") > 0))
    headers.upsert(checked.select("IdPortada"), accepted, batch_id)
    quarantine.upsert(checked.select("row_key"), refused, batch_id)
    checked.unpersist()


QUARANTINE_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "row_key", "type": "string", "nullable": True, "metadata": {}},
            {"name": "reasons", "type": {"type": "array", "elementType": "string", "containsNull": True}, "nullable": True, "metadata": {}},
        ],
    }
)


def interview_header_stream(
    spark: SparkSession,
    folder: str,
    exports: Exports,
    sink: str,
    checkpoint: str,
    config: SurveyConfig | None = None,
    pattern: str = "responses*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
):
    """Keep the header table current as exports arrive (register and code lists are static)."""
    static = _static_context(spark, exports, config or SurveyConfig())
    parents = {c.table: static.store.read(c.table, c.schema) for c in T.CATALOG_CONTRACTS.values()}
    headers = header_table(spark, sink)
    quarantine = BucketedTable(spark, f"{sink}/quarantine", QUARANTINE_SCHEMA, "row_key")
    changed = best_headers(read_export_stream(spark, folder, pattern, max_files), static)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_headers(headers, quarantine, batch, parents, batch_id)

    return _run(changed.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


# -- child tables ----------------------------------------------------------------------------------


def child_stream(
    spark: SparkSession,
    job: TableJob,
    folder: str,
    exports: Exports,
    header_sink: str,
    sink: str,
    checkpoint: str,
    config: SurveyConfig | None = None,
    pattern: str = "responses*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
    once: bool = False,
):
    """Append rows of a child table whose interview has a stored header; hold the others until it has.

    With ``once`` an interview with written rows gets no more; else every export counts, also one that
    comes in a later batch than another of its interview.  Micro-batch ``n`` writes version ``2n`` of
    the written, held and refused rows.  The end of the run, or of each micro-batch of an endless one,
    looks at the held rows again and writes version ``2n + 1``.  A repetition overwrites its version
    with the same rows, so restarts neither lose nor repeat any.
    """
    contract = job.contract
    static = _static_context(spark, exports, config or SurveyConfig())
    parents = {c.table: static.store.read(c.table, c.schema) for c in T.CATALOG_CONTRACTS.values()}
    headers = header_table(spark, header_sink)
    written = VersionedTable(spark, f"{sink}/rows", contract.schema)
    held = VersionedTable(spark, f"{sink}/pending", contract.schema)
    quarantine = VersionedTable(spark, f"{sink}/quarantine", QUARANTINE_SCHEMA)
    stream = read_export_stream(spark, folder, pattern, max_files)
    rows = job.build(JobContext(static.exports.replace(responses=stream), static.store, static.config))

    def add(batch: DataFrame | None, version: int) -> None:
        waiting = held.read(before=version)
        if batch is not None:
            waiting = waiting.unionByName(batch.select(*contract.names))
        if once:
            waiting = waiting.join(written.read_all(before=version).select("IdPortada").distinct(), "IdPortada", "left_anti")
        stored = headers.read().select("IdPortada")
        checked = conform(waiting.join(stored, "IdPortada", "left_semi"), contract, parents).persist()
        written.write(checked.where(F.size("reasons") == 0), version)
        quarantine.write(checked.where(F.size("reasons") > 0), version)
        checked.unpersist()
        # Last, because it says that the version is complete.
        held.write(waiting.join(stored, "IdPortada", "left_anti"), version)

    def write(batch: DataFrame, batch_id: int) -> None:
        add(batch, 2 * batch_id)
        if not available_now:
            add(None, 2 * batch_id + 1)

    query = _run(rows.writeStream.outputMode("append").foreachBatch(write), checkpoint, available_now)
    versions = held._versions()
    if available_now and versions:
        add(None, versions[-1] // 2 * 2 + 1)
    return query


def child_rows(spark: SparkSession, contract: TableContract, header_sink: str, sink: str) -> DataFrame:
    """The rows that a child stream has written, without those of interviews whose header was withdrawn since."""
    written = VersionedTable(spark, f"{sink}/rows", contract.schema).read_all()
    return written.join(header_table(spark, header_sink).read().select("IdPortada"), "IdPortada", "left_semi")


def cause_stream(spark: SparkSession, folder: str, exports: Exports, header_sink: str, sink: str, checkpoint: str, *args, **options):
    """Keep the chosen causes current; an interview with written causes gets no more.  Takes the options of :func:`child_stream`."""
    return child_stream(spark, JOBS_BY_NAME["interview_causes"], folder, exports, header_sink, sink, checkpoint, *args, once=True, **options)


def resource_stream(spark: SparkSession, folder: str, exports: Exports, header_sink: str, sink: str, checkpoint: str, *args, **options):
    """Keep the inputs, machines and practices of all exports current.  Takes the options of :func:`child_stream`."""
    return child_stream(spark, JOBS_BY_NAME["interview_resources"], folder, exports, header_sink, sink, checkpoint, *args, **options)
