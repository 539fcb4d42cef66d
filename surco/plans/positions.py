"""Interviews recorded where others were: made up at a desk, or the same farm visited again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.functions import completed, json_fields, wide_decimal

EARTH_RADIUS_M = 6_371_000
#: Digits of stored coordinates, about 0.1 m.
COORDINATE_SCALE = 6


def interview_positions(responses: DataFrame) -> DataFrame:
    """Each completed interview's distinct valid positions in degrees: ``interview__id, lat, lon``.

    The poles and the 180th meridian, which can be written in several ways, get one spelling.
    """
    read = responses.where(completed()).select("interview__id", json_fields("geo_est", ["Latitude", "Longitude"]).alias("gps"))
    lat, lon = (F.round(wide_decimal(f"gps.{m}"), COORDINATE_SCALE).cast("double") for m in ("Latitude", "Longitude"))
    valid = read.select("interview__id", lat.alias("lat"), lon.alias("lon")).where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    one_lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    return valid.select("interview__id", "lat", one_lon.alias("lon")).distinct()


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between points in degrees, exact also for close points."""
    half_chord = F.pow(F.sin(F.radians(lat_a - lat_b) / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(
        F.sin(F.radians(lon_a - lon_b) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), half_chord)))


def near_spots(spots: DataFrame, within_m: float) -> DataFrame:
    """Pairs of different spots with positions at most ``within_m`` apart, both ways round, with the other's interviews and the least distance.

    Space is cut into cubes, which know neither poles nor a date line.  A position is looked for in its
    own cube, and offered in every cube that its surroundings touch, at most eight.
    """
    edge, reach = max(2 * within_m, 1.0), within_m + 0.001
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = lambda at: F.floor(at / edge)
    own = spots.select("spot", "lat", "lon", *(cube(EARTH_RADIUS_M * c).alias(a) for a, c in axes.items()))
    offered = spots.select(F.col("spot").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "interviews",
                           *((EARTH_RADIUS_M * c).alias(a) for a, c in axes.items()))
    for a in axes:
        offered = offered.withColumn(a, F.explode(F.sequence(cube(F.col(a) - reach), cube(F.col(a) + reach))))
    distance = distance_m(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    pairs = own.join(offered, list(axes)).where(F.col("spot") != F.col("other")).withColumn("distance", distance)
    return pairs.where(F.col("distance") <= within_m).groupBy("spot", "other").agg(
        F.first("interviews").alias("interviews"), F.min("distance").alias("distance"))


def interviews_at_same_spot(responses: DataFrame, within_m: float = 100.0) -> DataFrame:
    """Completed interviews with others at most ``within_m`` metres away: ``interview__id, neighbours, nearest_m``.

    Interviews with exactly the same positions form a spot, and only spots are compared: a place where very
    many interviews were recorded is one row.  An interview exported with several positions is near another
    if any of their positions are, and each neighbour counts once.  Interviews without a valid position have none.
    """
    positions = interview_positions(responses)
    # Two hashes and the number of positions stand for the set of them.
    alike = ["n_positions", "hash_a", "hash_b"]
    placed = positions.groupBy("interview__id").agg(
        F.count("*").alias("n_positions"), F.bit_xor(F.xxhash64("lat", "lon")).alias("hash_a"), F.bit_xor(F.xxhash64("lon", "lat")).alias("hash_b"))
    groups = placed.groupBy(*alike).agg(F.min("interview__id").alias("spot"), F.count("*").alias("interviews"))
    spots = positions.withColumnRenamed("interview__id", "spot").join(groups.select("spot", "interviews"), "spot")
    near = near_spots(spots, within_m).groupBy("spot").agg(F.sum("interviews").alias("around"), F.min("distance").alias("distance"))
    shared = F.col("interviews") > 1
    counted = groups.join(near, "spot", "left").where(shared | F.col("around").isNotNull()).select(
        *alike, (F.col("interviews") - 1 + F.coalesce("around", F.lit(0))).alias("neighbours"), F.when(shared, 0.0).otherwise(F.col("distance")).alias("nearest_m"))
    return placed.join(counted, alike).select("interview__id", "neighbours", "nearest_m")
