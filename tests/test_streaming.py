"""Streaming jobs: restart from the checkpoint while files arrive, and compare with the batch jobs."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from surco import queries as q
from surco.plans import tables as T
from surco.sources.exports import read_exports
from surco.streaming.ingest import (
    COUNTS_SCHEMA,
    BucketedTable,
    VersionedTable,
    cause_stream,
    child_rows,
    completion_counts,
    completion_counts_stream,
    header_table,
    interview_header_stream,
    resource_stream,
)


def _landing(spark, sf0001, parts=3):
    """Split the export into files that arrive one by one (each interview's copies stay in one file)."""
    landing = tempfile.mkdtemp(prefix="surco-landing-")
    responses = read_exports(spark, sf0001).responses
    tagged = responses.withColumn("part", F.pmod(F.hash("interview__id"), F.lit(parts)))
    for i in range(parts):
        path = os.path.join(tempfile.mkdtemp(prefix="surco-part-"), "p")
        tagged.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.link(os.path.join(path, src), os.path.join(landing, f"responses-{i}.parquet"))
    return landing


def _move_in(landing, staging, name):
    os.rename(os.path.join(staging, name), os.path.join(landing, name))


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_header_stream_restarts_to_batch_result(spark, sf0001):
    landing = _landing(spark, sf0001)
    staging = tempfile.mkdtemp(prefix="surco-staging-")
    _move_in(staging, landing, "responses-2.parquet")
    out = tempfile.mkdtemp(prefix="surco-stream-")
    exports = read_exports(spark, sf0001)
    interview_header_stream(spark, landing, exports, out, f"{out}/ckpt", max_files=1)
    _move_in(landing, staging, "responses-2.parquet")
    interview_header_stream(spark, landing, exports, out, f"{out}/ckpt", max_files=1)
    assert _rows(header_table(spark, out).read()) == _rows(q.interviews(spark, sf0001))


def test_held_rows_are_released_at_the_end_of_the_run(spark, sf0001):
    landing = _landing(spark, sf0001)
    exports = read_exports(spark, sf0001)
    out = tempfile.mkdtemp(prefix="surco-stream-")
    causes = lambda: child_rows(spark, T.CAUSA_SIEMBRA, f"{out}/h", f"{out}/c")
    # Causes run first: no header is stored yet, so every row waits.
    cause_stream(spark, landing, exports, f"{out}/h", f"{out}/c", f"{out}/c-ckpt")
    assert causes().count() == 0
    interview_header_stream(spark, landing, exports, f"{out}/h", f"{out}/h-ckpt")
    for _ in range(2):  # No new file comes, and a further run finds nothing left to do.
        cause_stream(spark, landing, exports, f"{out}/h", f"{out}/c", f"{out}/c-ckpt")
        assert _rows(causes()) == _rows(q.interview_causes(spark, sf0001))


def test_copies_in_different_files_all_count(spark, data_root):
    """Repeated exports are spread over the files, and headers and resources take turns."""
    data = os.path.join(data_root, "odd")
    exports, landing, out = read_exports(spark, data), tempfile.mkdtemp(prefix="surco-landing-"), tempfile.mkdtemp(prefix="surco-stream-")
    for i, part in enumerate(exports.responses.randomSplit([1.0, 1.0, 1.0], seed=1)):
        part.coalesce(1).write.parquet(f"{out}/part-{i}")
    for i in range(3):
        name = next(f for f in os.listdir(f"{out}/part-{i}") if f.endswith(".parquet"))
        os.link(f"{out}/part-{i}/{name}", f"{landing}/responses-{i}.parquet")
        if i == 1:
            resource_stream(spark, landing, exports, f"{out}/h", f"{out}/r", f"{out}/r-ckpt", max_files=1)
        interview_header_stream(spark, landing, exports, f"{out}/h", f"{out}/h-ckpt")
        resource_stream(spark, landing, exports, f"{out}/h", f"{out}/r", f"{out}/r-ckpt", max_files=1)
    found = child_rows(spark, T.INSPRACTMAQ_SIEMBRA, f"{out}/h", f"{out}/r")
    assert _rows(found) == _rows(q.interview_resources(spark, data))


def test_upserts_rewrite_only_the_buckets_they_touch(spark):
    root = tempfile.mkdtemp(prefix="surco-buckets-")
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v int")
    table = BucketedTable(spark, root, rows(("a", 1)).schema, "k", buckets=8)
    first = rows(*((f"k{i}", i) for i in range(40)))
    table.upsert(first.select("k"), first, 0)
    one = rows(("k3", 33))
    for _ in range(2):  # A repeated version gives the same table.
        table.upsert(one.select("k"), one, 1)
        assert len([f for f in os.listdir(f"{root}/v=1") if f.startswith("bucket=")]) == 1
        assert dict(map(tuple, table.read().collect())) == {f"k{i}": 33 if i == 3 else i for i in range(40)}
    table.upsert(first.select("k"), first.limit(0), 2)
    assert table.read().count() == 0 and table.read(before=2).count() == 40
    table.upsert(one.select("k"), one, 3)
    assert not os.path.exists(f"{root}/v=0") and table.read().count() == 1


def test_completion_counts_stream_counts_every_row(spark, sf0001):
    landing = _landing(spark, sf0001)
    out = tempfile.mkdtemp(prefix="surco-stream-")
    completion_counts_stream(spark, landing, f"{out}/counts", f"{out}/ckpt")
    streamed = VersionedTable(spark, f"{out}/counts", COUNTS_SCHEMA).read()
    batch = completion_counts(read_exports(spark, sf0001).responses)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))
