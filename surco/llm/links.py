"""Connected components of a table of links, found by joins alone."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Makes Spark delete a query's shuffle files when it ends, not when the plan is garbage-collected.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession):
    """Free the local disks of each query that runs inside, for chains of jobs whose plans run once."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def saved(rows: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back: it is computed once, and survives lost executors."""
    with shuffles_released(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame, folder: str, passes: int | None = None) -> DataFrame:
    """``(node, label)`` for every node of ``links (a, b)``; the label is the smallest node that links reach.

    Each pass ties every node to the smallest node among its neighbours and
    itself: first the larger neighbours, then the smaller ones.  Long chains
    fold up in a number of passes that grows with the logarithm of their length.
    After ``passes`` of them, nodes with one label are connected, but connected ones may
    still have two labels; the nodes around one node have the same after a single pass.
    The links of each pass are written under ``folder``.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                  f"{folder}/links-0")
    turn, size = 0, None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
        turn += 1
        stars = saved(smaller.select("link.*").where("a <> b").distinct(), f"{folder}/links-{turn}")
        before, size = size, None if passes else sizes(stars)
        if turn == passes or (size and size == before):
            each = stars.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("label"))
            return each.groupBy("node").agg(F.min("label").alias("label"))


def sizes(links: DataFrame) -> tuple:
    """What two passes have in common only when nothing changed: number of links and a sum of their hashes."""
    with shuffles_released(links.sparkSession):
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
