"""Hand each document to a task together with the document that follows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are smaller than ``value``, found in two steps of about the root of their number."""
    step = max(1, round(len(bounds) ** 0.5))
    coarse = F.array(*map(F.lit, bounds[::step])) if bounds else F.array().cast("array<long>")
    below = F.size(F.filter(coarse, lambda b: b < value))
    fine = F.slice(F.array(*map(F.lit, bounds)), F.greatest(F.lit(1), (below - 1) * step + 1), step)
    return F.when(below == 0, 0).otherwise((below - 1) * step + F.size(F.filter(fine, lambda b: b < value)))


def in_order_with_next(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, text, ahead)`` sorted by id within partitions that hold consecutive ranges of ids.

    After each partition's documents comes the first document of the next one (of the first
    one, after the last), marked ``ahead``: it is there to be looked at only.  Rows that share
    an id are ordered by a hash of their text; rows without an id come first.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_column].cast("long").alias("id"), F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] if parts > 1 else []
    part = range_number(F.col("id"), sorted(set(cuts or []))).cast("int")
    firsts = [(r.part, r.first.id, r.first.key) for r in rows.groupBy(part.alias("part")).agg(
        F.min(F.struct("id", "key")).alias("first")).orderBy("part").collect()]
    before = [(first, key, firsts[i - 1][0]) for i, (_, first, key) in enumerate(firsts)]
    ahead = spark.createDataFrame(before, "first_id long, first_key long, before int")
    sent = rows.withColumn("part", part).join(
        F.broadcast(ahead), F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key")), "left")
    to = F.array_compact(F.array(F.struct(F.col("part").alias("to"), F.lit(False).alias("ahead")),
                                 F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("to"), F.lit(True).alias("ahead")))))
    each = sent.select("id", "key", "text", F.inline(to)).repartitionById(parts, "to")
    return each.sortWithinPartitions("ahead", "id", "key").select("id", "text", "ahead")
