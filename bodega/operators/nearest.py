"""Nearest places on a sphere, searched in cells of growing size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: Edges of the cubes that hold the unit sphere's points, in radii: from about 100 m to all.
CELL_EDGES = [2.0 ** -k for k in range(16, -2, -1)]
CROWD = 4


def known_place() -> Column:
    """Whether latitude and longitude tell a place; both 0 stand for none."""
    return (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
            & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))


def sphere_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cell(edge: float) -> list[Column]:
    """The cube around a place's point on the unit sphere, as three numbers."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor((x + 1) / edge).cast("int") for x in
            (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _search_edges(places: DataFrame) -> list[float]:
    """Growing edges to search in, from the largest one at which places share a cube with few others."""
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.array(*_cell(edge)).alias("cell"))
                      for i, edge in enumerate(CELL_EDGES)])
    crowds = (places.select(F.inline(cells)).groupBy("i", "cell").count().groupBy("i")
              .agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("crowd")).collect())
    start = max((r.i for r in crowds if r.crowd <= CROWD), default=0 if crowds else len(CELL_EDGES) - 1)
    return [*CELL_EDGES[start:-1:2], CELL_EDGES[-1]]


def nearest_places(rows: DataFrame, key: str, places: DataFrame, place_id: str) -> DataFrame:
    """(key, place_id, distance_km): the nearest of ``places`` for each of ``rows``.

    Both tables have ``latitude`` and ``longitude``; ``key`` is unique.  Ties
    go to the smaller ``place_id``; without a known place both results are
    null.  A row meets only the places in its own and the touching cubes, and
    the first cubes are the smaller the denser the places lie.  Whatever is
    found within one edge is nearest for certain; the other rows go on to
    larger cubes.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    places = (places.where(known_place()).groupBy("latitude", "longitude").agg(F.min(place_id).alias(place_id))
              .checkpoint())
    left = rows.where(known_place()).select(key, "latitude", "longitude")
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    found = []
    for edge in _search_edges(places):
        x, y, z = _cell(edge)
        near = places.select(place_id, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                             x.alias("_x"), y.alias("_y"), z.alias("_z"))
        for axis in ("_x", "_y", "_z"):
            near = near.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step"))
        met = (left.withColumns({"_x": x, "_y": y, "_z": z}).join(near.drop("_step"), ["_x", "_y", "_z"])
               .select(key, F.struct(sphere_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
                                     .alias("distance_km"), F.col(place_id)).alias("_near")))
        best = met.groupBy(key).agg(F.min("_near").alias("_near"))
        if edge < CELL_EDGES[-1]:  # a chord of one edge is a little shorter than its arc
            best = best.where(F.col("_near.distance_km") < edge * EARTH_KM)
        found.append(best.checkpoint())
        left = left.join(found[-1], key, "left_anti").checkpoint()
        if left.isEmpty():
            break
    nearest = reduce(DataFrame.union, found)
    return rows.select(key).join(nearest, key, "left").select(
        key, F.col(f"_near.{place_id}").alias(place_id), F.col("_near.distance_km").alias("distance_km"))
