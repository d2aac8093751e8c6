"""Great-circle distances and exact nearest neighbours without an all-pairs join.

Points are placed in cubes of a grid around the sphere, which has no seam at 180 degrees and
no narrow cells at the poles. Each query point is compared only with points in its own and the
26 surrounding cubes; its best candidate is final once it is closer than one edge. Unresolved
points retry with wider cubes, until these cover the globe. Stations sharing exact coordinates
are handled first by aggregates (their nearest is the smallest other id there, at distance 0),
so a crowded coordinate never expands into pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0

# Largest number of distinct points per cube at the finest search level.
CELL_POINTS = 64
# How much wider the cubes get from one level to the next, and the narrowest edge.
GROWTH = 4
FINEST_KM = 1e-9


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def sphere_cells(lat: Column, lon: Column, size: float, radius: float = EARTH_RADIUS_KM) -> list[Column]:
    """The cube of edge ``size`` km that holds a point of the sphere."""
    p, m = F.radians(lat), F.radians(lon)
    place = [F.cos(p) * F.cos(m), F.cos(p) * F.sin(m), F.sin(p)]
    return [F.floor(c * radius / size) for c in place]


def _densest(points: DataFrame, size: float, radius: float) -> int:
    cells = sphere_cells(F.col("_plat"), F.col("_plon"), size, radius)
    return points.groupBy(*cells).count().agg(F.max("count")).first()[0] or 0


def nearest_neighbours(stations: DataFrame, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """For each station (``location_id, latitude, longitude``) its nearest other station.

    Returns ``location_id, neighbour_id, distance_km``; ties go to the smaller id text.
    Stations without coordinates or without any other station get no row.
    """
    spark = stations.sparkSession
    ll = ["latitude", "longitude"]
    at = stations.groupBy(*ll).agg(F.count(F.lit(1)).alias("_n"), F.min("location_id").alias("_m1"))
    second = (
        stations.join(at.select(*ll, "_m1"), ll)
        .where(F.col("location_id") != F.col("_m1"))
        .groupBy(*ll)
        .agg(F.min("location_id").alias("_m2"))
    )
    shared = (
        stations.join(at.where(F.col("_n") > 1), ll)
        .join(second, ll)
        .select(
            "location_id",
            F.when(F.col("location_id") == F.col("_m1"), F.col("_m2")).otherwise(F.col("_m1")).alias("neighbour_id"),
            F.lit(0.0).alias("distance_km"),
        )
    )
    # One candidate per distinct coordinate: its smallest id wins any tie at that point.
    points = at.select(F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"), F.col("_m1").alias("_pid"))
    alone = stations.join(at.where(F.col("_n") == 1).select(*ll), ll).select("location_id", *ll)

    checkpoint_root(spark)
    points = points.where("_plat IS NOT NULL AND _plon IS NOT NULL").checkpoint()
    n = points.count()
    if n < 2:
        return shared
    # The first cells are as wide as the network's extent allows for one point each; where
    # points crowd, cells shrink until the densest is small enough to compare all with all.
    edges = [f(c) for c in sphere_cells(F.col("_plat"), F.col("_plon"), 1e-3, radius) for f in (F.min, F.max)]
    bounds = points.agg(*[e.alias(f"e{i}") for i, e in enumerate(edges)]).first()
    extent = max(high - low + 1 for low, high in zip(bounds[::2], bounds[1::2], strict=True)) * 1e-3
    size = extent / math.sqrt(n)
    while size > FINEST_KM and _densest(points, size, radius) > CELL_POINTS:
        size /= GROWTH

    found = []
    pending = alone.where("latitude IS NOT NULL AND longitude IS NOT NULL").checkpoint()
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        # Cubes as wide as the sphere reach all of it with their neighbours.
        last = size >= 2 * radius
        q = pending
        for name, cell in zip("ijk", sphere_cells(F.col("latitude"), F.col("longitude"), size, radius), strict=True):
            q = q.withColumn(f"_{name}", cell).withColumn(f"_d{name}", F.explode(steps))
            q = q.withColumn(f"_{name}", F.col(f"_{name}") + F.col(f"_d{name}")).drop(f"_d{name}")
        cells = sphere_cells(F.col("_plat"), F.col("_plon"), size, radius)
        p = points.select("*", *[c.alias(f"_{name}") for name, c in zip("ijk", cells, strict=True)])
        cand = q.join(p, ["_i", "_j", "_k"])
        cand = cand.where(~((F.col("_plat") == F.col("latitude")) & (F.col("_plon") == F.col("longitude"))))
        cand = cand.withColumn("_d", haversine_km(F.col("latitude"), F.col("longitude"), F.col("_plat"), F.col("_plon"), radius))
        best = cand.groupBy("location_id").agg(F.min(F.struct("_d", "_pid")).alias("_b"))
        # Whatever lies outside the 27 cubes is farther away than one edge.
        settled = best.where(F.lit(last) | (F.col("_b._d") < 0.999 * size)).select(
            "location_id", F.col("_b._pid").alias("neighbour_id"), F.col("_b._d").alias("distance_km")
        ).checkpoint()
        found.append(settled)
        pending = pending.join(settled.select("location_id"), "location_id", "left_anti").checkpoint()
        if last or pending.isEmpty():
            break
        size *= GROWTH
    result = shared
    for part in found:
        result = result.unionByName(part)
    return result
