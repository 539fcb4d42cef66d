"""Reports in which single producers matter: plans followed into the next year, and areas that name nobody."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.operators.frames import dedupe_by_key

SUM_DECIMAL = "decimal(16,2)"
#: Producer numbers that interviewers type when a producer has none.
NOBODY = (999999,)


def plans_against_outcomes(sowing: DataFrame, previous: DataFrame, headers: DataFrame, nobody: Sequence[int] = NOBODY) -> DataFrame:
    """Area planned in one year against what the same producers report a year later as last cycle's area.

    Takes the sowing plan by plot, the previous-cycle table and the headers.  Of several interviews of a
    producer in one year the latest counts, then the one with the smallest id.  Where an interview repeats
    a crop of last cycle, its largest area counts once.  A crop that was only planned, or only reported,
    counts with 0 on the other side.
    """
    yearly = dedupe_by_key(headers.where(~F.col("IdFolio").isin(*nobody)).select("IdFolio", "Anio", "IdPortada", "FechaEntrevista", "IdDeptoexplt"),
                           ["IdFolio", "Anio"], [(F.col("FechaEntrevista"), "desc_time"), (F.col("IdPortada"), "asc")])
    later = yearly.select("IdFolio", (F.col("Anio") - 1).alias("Anio"), F.col("IdPortada").alias("later_id"))
    followed = yearly.join(later, ["IdFolio", "Anio"]).select("IdFolio", "Anio", F.col("IdDeptoexplt").alias("IdDepto"), "IdPortada", "later_id")
    none = F.lit(0).cast(SUM_DECIMAL)
    planned = followed.join(sowing.select("IdPortada", "IdGrano", F.col("Area").alias("planned")), "IdPortada").withColumn("reported", none)
    grown = previous.groupBy(F.col("IdPortada").alias("later_id"), "IdGrano").agg(F.max("AreaCicloAnt").alias("reported"))
    reported = followed.join(grown, "later_id").withColumn("planned", none)
    sums = planned.unionByName(reported).groupBy("Anio", "IdDepto", "IdGrano").agg(
        F.count_distinct("IdFolio").alias("producers"), F.sum("planned").cast(SUM_DECIMAL).alias("planned"),
        F.sum("reported").cast(SUM_DECIMAL).alias("reported"))
    return sums.withColumn("realised", F.when(F.col("planned") != 0, F.col("reported").cast("double") / F.col("planned").cast("double")))


def publishable_area_table(sowing: DataFrame, headers: DataFrame, least: int = 3) -> DataFrame:
    """Expected area per crop and municipality, and per crop and department (``IdMunicipio`` null), safe to publish.

    Areas of fewer than ``least`` producers are withheld.  A reader could still subtract the published
    municipalities from their department's total; where what is left would belong to fewer than ``least``
    producers, the municipality with the fewest of them is withheld too (then the one with the lowest id).
    """
    total, cell = ["IdGrano", "IdDepto"], ["IdGrano", "IdDepto", "IdMunicipio"]
    rows = sowing.select("IdPortada", "IdGrano", F.col("IdDeptoexp").alias("IdDepto"), F.col("IdMuniexp").alias("IdMunicipio"), "Area")
    shares = rows.join(headers.select("IdPortada", "IdFolio"), "IdPortada").groupBy(*cell, "IdFolio").agg(F.sum("Area").alias("area"))
    cells = shares.groupBy(*cell).agg(F.count("*").alias("producers"), F.sum("area").alias("area"))
    totals = shares.groupBy(*total).agg(F.count_distinct("IdFolio").alias("producers"), F.sum("area").alias("area"))

    # A cell that is not withheld for itself has enough producers, so one more of them is always enough.
    exposed = (shares.join(cells.where(F.col("producers") < least), cell, "left_semi")
               .groupBy(*total).agg(F.count_distinct("IdFolio").alias("hidden")).where(F.col("hidden") < least))
    cover = (cells.where(F.col("producers") >= least).join(exposed, total).groupBy(*total)
             .agg(F.min(F.struct("producers", "IdMunicipio"))["IdMunicipio"].alias("cover")))
    judged = cells.join(cover, total, "left").withColumn(
        "withheld", (F.col("producers") < least) | F.coalesce(F.col("IdMunicipio") == F.col("cover"), F.lit(False)))
    whole = totals.withColumn("IdMunicipio", F.lit(None).cast("int")).withColumn("withheld", F.col("producers") < least)
    shown = F.when(~F.col("withheld"), F.col("area")).cast(SUM_DECIMAL).alias("area")
    return judged.drop("cover").unionByName(whole).select(*cell, shown, "withheld")
