"""Exports in several part files, exports of one interview that repeat, loads that run again, and session time zones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from surco import queries as q
from surco.operators.frames import dedupe_by_key
from surco.plans import tables as T
from surco.sources.store import ParquetStore


@pytest.fixture(scope="module")
def part_files(spark, sf0001, tmp_path_factory):
    """The smallest exports, with the interviews in several part files."""
    folder = tmp_path_factory.mktemp("exports")
    for name in os.listdir(sf0001):
        if name != "responses.parquet":
            os.symlink(f"{sf0001}/{name}", folder / name)
    spark.read.parquet(f"{sf0001}/responses.parquet").repartition(3).write.parquet(str(folder / "responses.parquet"))
    return str(folder)


@pytest.mark.parametrize("query", [q.stream_completion_counts, q.stream_interview_ingest, q.stream_child_ingest])
def test_streams_read_part_files_as_one_file(spark, sf0001, part_files, query):
    whole, parts = query(spark, sf0001), query(spark, part_files)
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_crops_count_over_all_exports_of_an_interview(spark, sf0001, part_files, tmp_path):
    """A made-up second export of every interview gives each roster row four times: two exports by two mentions of the crop."""
    folder = tmp_path / "twice"
    folder.mkdir()
    for name in os.listdir(sf0001):
        if name != "responses.parquet":
            os.symlink(f"{sf0001}/{name}", folder / name)
    once = spark.read.parquet(f"{sf0001}/responses.parquet").dropDuplicates(["interview__id"])
    once.write.parquet(str(tmp_path / "once" / "responses.parquet"))
    once.unionByName(once).write.parquet(str(folder / "responses.parquet"))
    for name in os.listdir(folder):
        if name != "responses.parquet":
            os.symlink(f"{sf0001}/{name}", tmp_path / "once" / name)
    rows = lambda path: q.sowing_plan(spark, str(path)).groupBy(F.col("IdEpoca") == 7).count().collect()
    single, double = (dict(map(tuple, rows(p))) for p in (tmp_path / "once", folder))
    # Package rows (season 7) come once for each export.
    assert double[False] == 4 * single[False] and double[True] == 2 * single[True]


def test_a_second_load_refuses_no_row_again(spark, sf0001, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    refused = lambda: {c.table: store.read_refused(c.table, c.schema).count() for c in T.ALL_CONTRACTS.values()}
    q.load_warehouse(spark, sf0001, str(tmp_path)).collect()
    first = refused()
    q.load_warehouse(spark, sf0001, str(tmp_path)).collect()
    assert sum(first.values()) > 0 and refused() == first


def test_latest_row_does_not_depend_on_the_time_zone(spark):
    """02:50 does not exist in New York on this day; 03:10 is later all the same."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(1, dt.datetime(2026, 3, 8, 2, 50)), (1, dt.datetime(2026, 3, 8, 3, 10)), (1, None)], "k int, t timestamp_ntz")
        assert dedupe_by_key(rows, ["k"], [(F.col("t"), "desc_time")]).first().t == dt.datetime(2026, 3, 8, 3, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
